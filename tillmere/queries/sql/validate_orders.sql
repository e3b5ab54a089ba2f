SELECT * EXCLUDE (landed_at, iso_time, any_time, units, price, line_total) FROM read_orders WHERE reasons IS NOT NULL
