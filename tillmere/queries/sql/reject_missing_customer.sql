SELECT * EXCLUDE (folder_date, source_file, landed_at), 'missing_customer' AS reasons
FROM order_rows
WHERE coalesce(trim(customer_id, ' '), '') = ''
