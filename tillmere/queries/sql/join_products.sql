SELECT
    product_id, order_id, customer_id, sku, product_name, category, price AS product_unit_price,
    p.currency AS product_currency, is_active AS product_active
FROM order_rows LEFT JOIN read_products p USING (product_id)
