WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
