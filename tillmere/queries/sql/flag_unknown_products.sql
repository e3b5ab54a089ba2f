SELECT
    * EXCLUDE (folder_date, source_file, landed_at),
    NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id) AS unknown_product
FROM order_rows o
