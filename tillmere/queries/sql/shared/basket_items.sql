SELECT DISTINCT order_id, product_id FROM accepted_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
