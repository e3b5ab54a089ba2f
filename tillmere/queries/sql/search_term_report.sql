WITH steps AS (
    SELECT *, lead(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS next_type
    FROM clean_events WHERE event_type IN ('search', 'add_to_cart')
)
SELECT
    lower(regexp_replace(trim(search_term, ' '), ' +', ' ', 'g')) AS term, count(*) AS search_count,
    count(DISTINCT session_id) AS session_count, count(DISTINCT customer_id) AS customer_count,
    count(session_id) FILTER (next_type = 'add_to_cart') AS led_to_cart
FROM steps
WHERE event_type = 'search' AND term <> ''
GROUP BY ALL
