WITH RECURSIVE needed AS MATERIALIZED (
    SELECT count(DISTINCT order_id) AS baskets, greatest(5, (baskets + 1999) // 2000) AS least_baskets FROM basket_items
), items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM basket_items
    QUALIFY basket_count >= (SELECT least_baskets FROM needed)
), holders AS (
    SELECT order_id, [product_id] AS products, basket_count FROM items
    UNION ALL
    SELECT
        h.order_id, list_append(h.products, i.product_id),
        count(*) OVER (PARTITION BY h.products, i.product_id) AS together
    FROM holders h JOIN items i ON i.order_id = h.order_id AND i.product_id > h.products[-1]
    QUALIFY together >= (SELECT least_baskets FROM needed)
)
SELECT DISTINCT
    array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, basket_count,
    basket_count / (SELECT baskets FROM needed) AS support
FROM holders
WHERE len(products) > 1
