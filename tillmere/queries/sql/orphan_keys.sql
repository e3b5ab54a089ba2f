WITH records AS (
    SELECT 'raw_orders' AS dataset, customer_id, product_id, folder_date FROM order_rows
    UNION ALL SELECT 'web_events', customer_id, product_id, folder_date FROM event_rows
), orphans AS (
    SELECT dataset, 'customer_id' AS key_name, customer_id AS key_value, folder_date
    FROM records ANTI JOIN customer_rows USING (customer_id)
    UNION ALL SELECT dataset, 'product_id', product_id,
    folder_date FROM records ANTI JOIN product_rows USING (product_id)
)
SELECT
    dataset, key_name, key_value, count(*) AS row_count,
    min(folder_date) AS first_folder_date, max(folder_date) AS last_folder_date
FROM orphans
WHERE trim(key_value, ' ') <> ''
GROUP BY ALL
