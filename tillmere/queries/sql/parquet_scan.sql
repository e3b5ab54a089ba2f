SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM order_rows
