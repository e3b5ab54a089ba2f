WITH moments AS (
    SELECT customer_id, event_time, count(*) AS events, count(*) FILTER (event_type = 'add_to_cart') AS carts
    FROM timed_events WHERE trim(customer_id, ' ') <> '' GROUP BY ALL
), gaps AS (
    SELECT *, if(event_time <= lag(event_time) OVER (PARTITION BY customer_id
        ORDER BY event_time) + INTERVAL 30 MINUTES, 0, 1) AS opens
    FROM moments
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit FROM gaps
)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    sum(events)::BIGINT AS row_count, sum(carts)::BIGINT AS cart_rows
FROM numbered
GROUP BY customer_id, visit
