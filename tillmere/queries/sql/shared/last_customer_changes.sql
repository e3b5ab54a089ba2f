SELECT * FROM customer_changes
QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
