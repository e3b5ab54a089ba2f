WITH landed AS (
    SELECT order_id, product_id, landed_at AT TIME ZONE 'UTC' AS clock, strftime(clock, '%Y%m%d%H%M%S') AS batch_id
    FROM order_rows
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY clock, order_id NULLS FIRST,
        product_id NULLS FIRST) AS batch_index
    FROM landed
)
SELECT
    printf('ORD-%s-%04d', batch_id, batch_index) AS batch_order_id, batch_id, batch_index,
    strftime(clock, '%Y') AS year, strftime(clock, '%m') AS month, strftime(clock, '%d') AS day,
    replace(strftime(clock, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS landed_text, order_id, product_id
FROM numbered
