SELECT nullif(COLUMNS(* EXCLUDE (update_id, changed_at, landed_at)), '') AS '\0', update_id, changed_at
FROM product_updates
WHERE product_id <> ''
