SELECT
    event_id, event_time, event_time::DATE AS event_date, e.customer_id, session_id, event_type, page_path,
    coalesce(e.product_id, viewed) AS product_id, search_term, device, utm_source, category, loyalty_tier
FROM clean_events e
LEFT JOIN product_master p ON p.product_id = coalesce(e.product_id, viewed)
LEFT JOIN customer_master c ON c.customer_id = e.customer_id
