SELECT
    order_timestamp::DATE AS order_date, channel, category, order_currency, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(31, 2) AS gross_sales,
    (((gross_sales * 10000000)::HUGEINT // count(line_total))::DECIMAL(30, 0) * 0.0000001)::DECIMAL(25,
        6) AS avg_line_total
FROM joined_orders
WHERE landed_at < TIMESTAMPTZ '2025-03-15 00:00:00+00' OR order_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-21'
GROUP BY 1, 2, 3, 4
