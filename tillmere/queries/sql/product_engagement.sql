WITH views AS (
    SELECT viewed AS product_id, count(*) AS views, count(DISTINCT session_id) AS viewers FROM clean_events GROUP BY 1
), adds AS (
    SELECT product_id, count(*) AS adds FROM clean_events WHERE event_type = 'add_to_cart' GROUP BY ALL
), sold AS (
    SELECT product_id, count(DISTINCT order_id) AS bought FROM accepted_lines GROUP BY ALL
)
SELECT
    product_id, category, coalesce(views, 0) AS view_count, coalesce(viewers, 0) AS view_sessions,
    coalesce(adds, 0) AS cart_adds, coalesce(bought, 0) AS order_count, cart_adds / views AS cart_rate
FROM views FULL JOIN adds USING (product_id) FULL JOIN sold USING (product_id)
    LEFT JOIN product_master USING (product_id)
WHERE product_id IS NOT NULL
