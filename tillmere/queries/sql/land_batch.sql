SELECT
    strftime(landed_at AT TIME ZONE 'UTC', 'orders/year=%Y/month=%m/day=%d') AS folder,
    * EXCLUDE (folder_date, source_file, landed_at)
FROM order_rows
