SELECT
    any_time::DATE AS order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT folder_date) AS source_folders, ceil(count(*) / 2000000)::BIGINT AS file_count
FROM read_orders
GROUP BY ALL
