WITH cells AS (
    SELECT 'raw_orders' AS dataset, name, value
    FROM order_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (folder_date, source_file, landed_at))))
    UNION ALL SELECT 'raw_customers', name,
    value FROM customer_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', name,
    value FROM product_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_events', name, value
    FROM event_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (folder_date, landed_at))))
), judged AS (
    SELECT cells.*,
        CASE
            WHEN name IN ('order_timestamp', 'created_at', 'event_timestamp') THEN any_time IS NULL
            WHEN name = 'quantity' THEN whole IS NULL
            WHEN name = 'unit_price' THEN price IS NULL
            WHEN name = 'active' THEN coalesce(value NOT IN (SELECT active FROM read_products
                WHERE is_active IS NOT NULL), true)
        END AS without_value
    FROM cells LEFT JOIN times t ON t.text = value LEFT JOIN numbers n ON n.text = value
)
SELECT
    dataset, name AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    sum(without_value::INT * (value IS NOT NULL)::INT)::BIGINT AS unreadable_count
FROM judged
GROUP BY ALL
