WITH lines AS (
    SELECT any_time::DATE AS order_date, currency AS order_currency,
        if(reasons IS NULL, 'accepted', 'rejected') AS stage, line_total
    FROM read_orders
    UNION ALL SELECT order_timestamp::DATE, order_currency, 'silver', line_total FROM validated_lines
)
SELECT
    order_date, order_currency,
    count(*) FILTER (stage <> 'silver') AS raw_lines,
    count(*) FILTER (stage = 'rejected') AS rejected_lines,
    count(*) FILTER (stage = 'accepted') AS accepted_lines,
    count(*) FILTER (stage = 'silver') AS silver_lines,
    coalesce(sum(line_total) FILTER (stage = 'accepted'), 0)::DECIMAL(31, 2) AS accepted_revenue,
    coalesce(sum(line_total) FILTER (stage = 'silver'), 0)::DECIMAL(31, 2) AS silver_revenue,
    silver_revenue AS gold_revenue,
    (silver_revenue - accepted_revenue)::DECIMAL(31, 2) AS join_inflation
FROM lines
GROUP BY 1, 2
