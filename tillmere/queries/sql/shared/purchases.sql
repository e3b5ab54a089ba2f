SELECT customer_id, order_id, min(any_time) AS purchased_at
FROM accepted_lines
WHERE order_id IS NOT NULL AND any_time IS NOT NULL
GROUP BY ALL
