SELECT
    f[1] AS order_id, f[2] AS order_timestamp, f[3] AS customer_id, f[4] AS product_id, f[5] AS quantity,
    f[6] AS unit_price, f[7] AS currency, f[8] AS payment_method, f[9] AS channel,
    folder_date, file_path AS source_file
FROM (SELECT file_path, folder_date, unnest(records) AS f FROM order_files WHERE header_status = 'ok')
WHERE len(f) = 9
