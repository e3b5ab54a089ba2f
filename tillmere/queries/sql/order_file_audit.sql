SELECT
    file_path, header_status, len(records) AS record_count,
    len([r FOR r IN records IF len(r) < len(header)]) AS short_records,
    len([r FOR r IN records IF len(r) > len(header)]) AS long_records,
    nullif(min(file_path) OVER (PARTITION BY sha256), file_path) AS duplicate_of
FROM order_files
