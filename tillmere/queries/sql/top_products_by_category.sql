WITH sold AS (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month, category, order_currency, product_id,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
    FROM validated_lines WHERE order_timestamp IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT
    order_month, category, order_currency,
    (row_number() OVER (PARTITION BY order_month, category, order_currency ORDER BY revenue DESC, product_id))::INT
        AS sales_rank,
    product_id, units_sold, revenue
FROM sold
QUALIFY sales_rank <= 10
