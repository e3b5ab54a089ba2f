WITH first_copies AS (
    SELECT * FROM timed_events
    WHERE event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_time, event_timestamp DESC, customer_id DESC, session_id DESC, event_type DESC, page DESC,
            product_id DESC, search_term DESC, device DESC, utm_source DESC
    )
)
SELECT
    * REPLACE (CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id),
    nullif(regexp_extract(page, '^[^?#]*'), '') AS page_path,
    CASE WHEN event_type = 'page_view' THEN nullif(regexp_extract(page_path, '(?s)^/products/(.*)', 1),
        '') END AS viewed
FROM first_copies
