SELECT
    * EXCLUDE (folder_date, source_file, landed_at),
    year(folder_date)::INT AS year, month(folder_date)::INT AS month, day(folder_date)::INT AS day
FROM order_rows
WHERE folder_date BETWEEN DATE '2025-01-27' AND DATE '2025-03-04'
