SELECT
    o.order_id, o.iso_time AS order_timestamp, o.customer_id, o.product_id, o.units AS quantity,
    o.price AS order_unit_price, o.line_total, o.currency AS order_currency, o.payment_method, o.channel,
    c.first_name, c.last_name, c.email, c.country, c.state, c.loyalty_tier,
    p.sku, p.product_name, p.category, p.price AS product_unit_price, p.currency AS product_currency,
    p.is_active AS product_active,
    p.product_id IS NULL AS unknown_product, o.any_time, o.reasons, o.landed_at
FROM read_orders o
LEFT JOIN customer_rows c ON c.customer_id = o.customer_id
LEFT JOIN read_products p ON p.product_id = o.product_id
