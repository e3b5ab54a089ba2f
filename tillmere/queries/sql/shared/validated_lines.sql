SELECT * EXCLUDE (any_time, reasons, landed_at) REPLACE (any_time AS order_timestamp),
    any_time IS NULL AS invalid_timestamp
FROM joined_orders
WHERE reasons IS NULL
