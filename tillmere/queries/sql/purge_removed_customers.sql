SELECT
    order_id, order_timestamp, customer_id, product_id, line_total,
    if(removed, NULL, s.first_name) AS first_name, if(removed, NULL, s.last_name) AS last_name,
    if(removed, NULL, s.email) AS email, s.loyalty_tier
FROM silver_lines s LEFT JOIN last_customer_changes USING (customer_id)
