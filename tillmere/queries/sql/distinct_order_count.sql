SELECT channel, order_currency, count(DISTINCT order_id) AS order_count FROM silver_lines GROUP BY ALL
