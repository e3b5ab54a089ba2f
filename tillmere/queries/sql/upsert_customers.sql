SELECT * EXCLUDE (update_id, removed, changed_at), changed_at AT TIME ZONE 'UTC' AS changed_at
FROM last_customer_changes
WHERE NOT removed
UNION ALL
SELECT *, NULL FROM customer_master ANTI JOIN customer_changes USING (customer_id)
