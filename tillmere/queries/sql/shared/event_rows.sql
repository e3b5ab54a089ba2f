SELECT nullif(COLUMNS(* EXCLUDE (folder_date, landed_at)), '') AS '\0', folder_date, landed_at FROM web_events
