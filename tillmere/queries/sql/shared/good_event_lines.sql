SELECT
    max(text) FILTER (key = 'event_id') AS event_id,
    max(text) FILTER (key = 'event_timestamp') AS event_timestamp,
    max(text) FILTER (key = 'customer_id') AS customer_id,
    max(text) FILTER (key = 'session_id') AS session_id,
    max(text) FILTER (key = 'event_type') AS event_type,
    max(text) FILTER (key = 'page') AS page,
    max(text) FILTER (key = 'product_id') AS product_id,
    max(text) FILTER (key = 'search_term') AS search_term,
    max(text) FILTER (key = 'device') AS device,
    max(text) FILTER (key = 'utm_source') AS utm_source,
    folder_date, file_path AS source_file
FROM event_entries
GROUP BY file_path, folder_date, line_number
