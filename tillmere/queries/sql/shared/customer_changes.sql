SELECT nullif(COLUMNS(* EXCLUDE (update_id, removed, changed_at, landed_at)), '') AS '\0', update_id, removed,
    changed_at
FROM customer_updates
WHERE customer_id <> ''
