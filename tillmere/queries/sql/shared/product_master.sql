SELECT * FROM read_products
WHERE product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY sku DESC, product_name DESC, category DESC, unit_price DESC, currency DESC, active DESC
)
