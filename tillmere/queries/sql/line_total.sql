SELECT order_id, product_id, units AS quantity, price AS order_unit_price, line_total FROM read_orders
