SELECT order_timestamp::DATE AS order_date, category, order_currency, sum(line_total)::DECIMAL(31, 2) AS revenue
FROM validated_lines
GROUP BY ALL
