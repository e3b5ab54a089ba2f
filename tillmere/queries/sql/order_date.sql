SELECT order_id, iso_time AS order_timestamp, iso_time::DATE AS order_date FROM read_orders
