SELECT * FROM customer_rows
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY first_name DESC, last_name DESC, email DESC, country DESC, state DESC, created_at DESC, loyalty_tier DESC
)
