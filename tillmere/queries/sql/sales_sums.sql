SELECT channel, order_currency, sum(quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(31, 2) AS gross_sales
FROM silver_lines
GROUP BY ALL
