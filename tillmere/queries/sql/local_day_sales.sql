SELECT
    (order_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS local_date,
    channel, category, order_currency, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(31, 2) AS gross_sales,
    (((gross_sales * 10000000)::HUGEINT // count(line_total))::DECIMAL(30, 0) * 0.0000001)::DECIMAL(25,
        6) AS avg_line_total
FROM silver_lines
GROUP BY 1, 2, 3, 4
