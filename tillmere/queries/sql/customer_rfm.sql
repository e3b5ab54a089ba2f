WITH accounts AS (
    SELECT customer_id, currency AS order_currency, max(any_time) AS last_order_at,
        count(DISTINCT order_id) AS order_count, coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
    FROM accepted_lines WHERE any_time IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (peers ORDER BY last_order_at) - 1) // count(*) OVER peers)::INT AS recency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY order_count) - 1) // count(*) OVER peers)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY revenue) - 1) // count(*) OVER peers)::INT AS spend_score
FROM accounts
WINDOW peers AS (PARTITION BY order_currency)
