WITH regions AS (
    SELECT country, state, loyalty_tier, order_currency, count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT order_id) AS order_count, coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
    FROM validated_lines GROUP BY ALL
)
SELECT *, revenue / nullif(order_count, 0) AS revenue_per_order,
    revenue / nullif(sum(revenue) OVER (PARTITION BY order_currency), 0) AS revenue_share
FROM regions
