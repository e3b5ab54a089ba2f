SELECT
    order_currency, order_month, channel, category,
    grouping(order_month) = 1 AS all_months, grouping(channel) = 1 AS all_channels,
    grouping(category) = 1 AS all_categories,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(31, 2) AS revenue
FROM (SELECT *, date_trunc('month', order_timestamp)::DATE AS order_month FROM validated_lines)
GROUP BY order_currency, CUBE (order_month, channel, category)
