SELECT
    customer_id, order_currency, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
    sum(line_total)::DECIMAL(31, 2) AS lifetime_value,
    min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM validated_lines
GROUP BY ALL
