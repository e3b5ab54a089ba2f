WITH judged AS (
    SELECT *,
        1 < row_number() OVER (
            PARTITION BY order_id, order_timestamp, customer_id, product_id, quantity, unit_price, currency,
                payment_method, channel
            ORDER BY folder_date
        ) AS is_repeat,
        EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = o.customer_id) AS has_customer,
        EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id) AS has_product
    FROM read_orders o
)
SELECT
    folder_date, count(*) AS line_count,
    count(*) FILTER (reasons LIKE '%missing_customer%') AS missing_customer,
    count(*) FILTER (trim(customer_id, ' ') <> '' AND NOT has_customer) AS unknown_customer,
    count(*) FILTER (NOT has_product) AS unknown_product,
    count(*) FILTER (units < 0) AS negative_quantity,
    count(*) FILTER (reasons LIKE '%bad%') AS unreadable_number,
    count(*) FILTER (any_time IS NULL) AS invalid_timestamp,
    count(*) FILTER (is_repeat) AS repeated_lines,
    count(reasons) / count(*) AS reject_rate
FROM judged
GROUP BY ALL
