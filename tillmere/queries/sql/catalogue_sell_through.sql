WITH sold AS (
    SELECT product_id, category, is_active AS product_active, count(DISTINCT order_id) AS order_count,
        coalesce(sum(units), 0)::BIGINT AS units_sold, max(any_time) AS last_sold_at
    FROM product_master LEFT JOIN accepted_lines USING (product_id) GROUP BY ALL
), placed AS (
    SELECT *, sum(units_sold) OVER (ORDER BY units_sold DESC, product_id) - units_sold AS ahead,
        sum(units_sold) OVER () AS total
    FROM sold
)
SELECT * EXCLUDE (ahead, total),
    CASE WHEN units_sold = 0 THEN 'unsold' WHEN 5 * ahead < 4 * total THEN 'A' WHEN 20 * ahead < 19 * total THEN 'B'
        ELSE 'C' END AS sales_class
FROM placed
