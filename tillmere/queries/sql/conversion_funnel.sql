WITH viewing AS (
    SELECT *, (SELECT min(event_time) FROM clean_events
        WHERE session_id = s.session_id AND viewed IS NOT NULL) AS viewed_at
    FROM sessions s
), carting AS (
    SELECT *, (
        SELECT min(event_time) FROM clean_events
        WHERE session_id = s.session_id AND event_type = 'add_to_cart' AND event_time >= viewed_at
    ) AS carted_at
    FROM viewing s
), ordering AS (
    SELECT *, EXISTS (
        SELECT 1 FROM purchases
        WHERE customer_id = s.customer_id AND purchased_at BETWEEN carted_at AND ended_at + INTERVAL 1 HOUR
    ) AS bought
    FROM carting s
)
SELECT utm_source, device, count(*) AS session_count, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(*) FILTER (bought) AS ordered
FROM ordering
GROUP BY ALL
