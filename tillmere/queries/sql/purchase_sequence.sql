SELECT *,
    row_number() OVER in_order AS purchase_number,
    lag(purchased_at) OVER in_order AS previous_at,
    (purchased_at::DATE - previous_at::DATE)::INT AS days_since_previous,
    count(*) OVER (
        PARTITION BY customer_id ORDER BY purchased_at
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS purchases_prior_30d
FROM purchases
WINDOW in_order AS (PARTITION BY customer_id ORDER BY purchased_at, order_id)
