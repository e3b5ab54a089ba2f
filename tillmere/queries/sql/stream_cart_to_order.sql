SELECT event_id, customer_id, product_id, event_time AS added_at, order_id, any_time AS ordered_at
FROM timed_events JOIN accepted_lines USING (customer_id, product_id)
WHERE event_type = 'add_to_cart' AND event_id IS NOT NULL
    AND any_time BETWEEN event_time AND event_time + INTERVAL 60 MINUTES
QUALIFY 1 = row_number() OVER (PARTITION BY event_id, customer_id, product_id, event_time ORDER BY any_time,
    order_id NULLS FIRST)
