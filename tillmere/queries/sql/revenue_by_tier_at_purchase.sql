WITH changes AS (
    SELECT customer_id, changed_at AT TIME ZONE 'UTC' AS moment, if(removed, NULL, loyalty_tier) AS tier
    FROM customer_changes
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
)
SELECT
    date_trunc('month', any_time)::DATE AS order_month, if(moment IS NULL, m.loyalty_tier, tier) AS loyalty_tier,
    currency AS order_currency, count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
FROM accepted_lines l
ASOF LEFT JOIN changes c ON c.customer_id = l.customer_id AND moment <= any_time
LEFT JOIN customer_master m ON m.customer_id = l.customer_id
WHERE any_time IS NOT NULL
GROUP BY 1, 2, 3
