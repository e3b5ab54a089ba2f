SELECT
    session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    last(customer_id ORDER BY event_time, event_id) FILTER (customer_id IS NOT NULL) AS customer_id,
    first(device ORDER BY event_time, event_id) FILTER (device IS NOT NULL) AS device,
    first(utm_source ORDER BY event_time, event_id) FILTER (utm_source IS NOT NULL) AS utm_source,
    first(page_path ORDER BY event_time, event_id)
        FILTER (page_path IS NOT NULL AND event_type = 'page_view') AS entry_page,
    last(page_path ORDER BY event_time, event_id)
        FILTER (page_path IS NOT NULL AND event_type = 'page_view') AS exit_page
FROM clean_events
WHERE session_id IS NOT NULL
GROUP BY session_id
