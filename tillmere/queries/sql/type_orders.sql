SELECT
    order_id, iso_time AS order_timestamp, customer_id, product_id, units AS quantity, price AS unit_price,
    currency, payment_method, channel
FROM read_orders
