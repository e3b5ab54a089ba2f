SELECT * EXCLUDE (folder_date, source_file, landed_at), 'negative_quantity' AS reasons
FROM order_rows
WHERE quantity IN (SELECT text FROM numbers WHERE whole < 0)
