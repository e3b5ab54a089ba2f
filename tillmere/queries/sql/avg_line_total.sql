SELECT channel, order_currency,
    (((sum(line_total) * 10000000)::HUGEINT // count(line_total))::DECIMAL(30, 0) * 0.0000001)::DECIMAL(25,
        6) AS avg_line_total
FROM silver_lines
GROUP BY ALL
