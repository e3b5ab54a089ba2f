SELECT * EXCLUDE (unknown_product, any_time, reasons, landed_at) FROM joined_orders
