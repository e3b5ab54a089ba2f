WITH lines AS (
    SELECT *, any_time::DATE - (
        SELECT max(s.any_time) FROM accepted_lines s
        WHERE r.units < 0 AND s.units > 0 AND s.any_time <= r.any_time
            AND s.customer_id = r.customer_id AND s.product_id = r.product_id
    )::DATE AS days
    FROM read_orders r
    WHERE product_id IS NOT NULL AND coalesce(reasons, 'negative_quantity') = 'negative_quantity'
)
SELECT
    product_id,
    coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS units_sold,
    -(sum(units) FILTER (units < 0))::BIGINT AS units_returned,
    count(*) FILTER (units < 0) AS return_lines,
    return_lines - count(days) AS unmatched_returns,
    avg(days) AS avg_days_to_return,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM lines
GROUP BY product_id
HAVING return_lines > 0
