SELECT event_id, session_id, customer_id, product_id, event_time AS added_at, price AS list_price,
    currency AS list_currency
FROM clean_events e LEFT JOIN product_master USING (product_id)
WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM accepted_lines l
    WHERE l.customer_id = e.customer_id AND l.product_id = e.product_id
        AND any_time BETWEEN event_time AND event_time + INTERVAL 24 HOURS
)
