WITH records AS (
    SELECT 'raw_orders' AS dataset, order_id AS record_id, order_timestamp AS raw_text FROM order_rows
    UNION ALL SELECT 'raw_customers', customer_id, created_at FROM customer_rows
    UNION ALL SELECT 'web_events', event_id, event_timestamp FROM event_rows
)
SELECT
    records.*, any_time AS standard_time,
    CASE WHEN iso_time IS NOT NULL THEN 'iso' WHEN any_time IS NOT NULL THEN 'day_first' END AS time_format,
    any_time IS NULL AS invalid_timestamp
FROM records LEFT JOIN times ON text = raw_text
