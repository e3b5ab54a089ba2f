SELECT
    * EXCLUDE (folder_date, source_file),
    year(folder_date)::INT AS year, month(folder_date)::INT AS month, day(folder_date)::INT AS day, source_file
FROM good_records
