WITH ids AS (
    SELECT 'raw_customers' AS dataset, customer_id AS key_value, count(*) AS master_rows,
        count(DISTINCT c) AS distinct_rows,
        (SELECT count(*) FROM order_rows o WHERE o.customer_id = c.customer_id) AS order_lines
    FROM customer_rows c GROUP BY customer_id
    UNION ALL
    SELECT 'raw_products', product_id, count(*), count(DISTINCT p),
        (SELECT count(*) FROM order_rows o WHERE o.product_id = p.product_id)
    FROM product_rows p GROUP BY product_id
)
SELECT *, order_lines * (master_rows - 1) AS extra_lines FROM ids WHERE key_value IS NOT NULL AND master_rows > 1
