SELECT
    key AS key_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count, count(DISTINCT file_path) AS file_count,
    min(folder_date) AS first_folder_date, max(folder_date) AS last_folder_date,
    key IN ('event_id', 'event_timestamp', 'customer_id', 'session_id', 'event_type', 'page', 'product_id',
        'search_term', 'device', 'utm_source') AS declared
FROM event_entries
WHERE key IS NOT NULL
GROUP BY ALL
