SELECT
    date_trunc('hour', event_time) AS hour_start, event_type, device, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, count(DISTINCT session_id) AS session_count
FROM timed_events
GROUP BY ALL
