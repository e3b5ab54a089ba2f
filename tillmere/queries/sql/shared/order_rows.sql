SELECT nullif(COLUMNS(* EXCLUDE (folder_date, source_file, landed_at)), '') AS '\0', folder_date, source_file, landed_at
FROM raw_orders
