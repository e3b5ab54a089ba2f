WITH methods AS (
    SELECT date_trunc('week', any_time)::DATE AS week_start, channel, currency AS order_currency, payment_method,
        count(DISTINCT order_id) AS order_count, coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
    FROM accepted_lines GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY week_start, channel, order_currency), 0) AS revenue_share
FROM methods
