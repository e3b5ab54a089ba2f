SELECT * FROM read_orders WHERE reasons IS NULL
