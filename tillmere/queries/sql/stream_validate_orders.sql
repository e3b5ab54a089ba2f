SELECT
    order_id, order_timestamp, customer_id, product_id, quantity, unit_price, currency, payment_method, channel,
    if(reasons IS NULL, 'accepted', 'rejected') AS outcome, reasons,
    NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id) AS unknown_product,
    any_time IS NULL AS invalid_timestamp
FROM read_orders o
