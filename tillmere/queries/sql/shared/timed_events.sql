SELECT e.*, t.any_time AS event_time
FROM event_rows e
JOIN times t ON t.text = e.event_timestamp AND t.any_time IS NOT NULL
