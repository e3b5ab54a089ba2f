SELECT
    product_id, sku, product_name, category, price AS product_unit_price, currency AS product_currency,
    is_active AS product_active
FROM read_products
