SELECT
    order_id, product_id, any_time AS order_timestamp, customer_id, units AS quantity, price AS unit_price,
    currency, payment_method, channel, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM accepted_lines a
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY a.landed_at DESC, a.order_timestamp DESC, customer_id DESC, a.quantity DESC, a.unit_price DESC,
        currency DESC, payment_method DESC, channel DESC
)
