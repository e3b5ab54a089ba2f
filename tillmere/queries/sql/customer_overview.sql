WITH ids AS (
    SELECT customer_id FROM customer_rows UNION SELECT customer_id FROM accepted_lines UNION SELECT customer_id
        FROM clean_events
), tastes AS (
    SELECT customer_id, category, count(*) AS lines
    FROM accepted_lines JOIN product_master USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT
    i.customer_id, m.customer_id IS NOT NULL AS in_master, loyalty_tier, any_time AS created_at,
    (SELECT count(*) FROM purchases WHERE customer_id = i.customer_id) AS purchase_count,
    (SELECT max(purchased_at) FROM purchases WHERE customer_id = i.customer_id) AS last_purchase_at,
    (SELECT first(category ORDER BY lines DESC, category) FROM tastes
        WHERE customer_id = i.customer_id) AS favourite_category,
    (SELECT count(DISTINCT session_id) FROM clean_events WHERE customer_id = i.customer_id) AS session_count,
    (SELECT max(event_time) FROM clean_events WHERE customer_id = i.customer_id) AS last_seen_at
FROM ids i
LEFT JOIN customer_master m ON m.customer_id = i.customer_id
LEFT JOIN times ON text = m.created_at
WHERE trim(i.customer_id, ' ') <> ''
