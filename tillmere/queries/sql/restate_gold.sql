WITH catalogue AS (
    SELECT product_id, last(category ORDER BY changed_at, update_id) AS category FROM product_changes GROUP BY ALL
    UNION ALL SELECT product_id, category FROM product_rows ANTI JOIN product_changes USING (product_id)
), restated AS (
    SELECT
        iso_time::DATE AS order_date, channel, category, currency AS order_currency,
        count(DISTINCT order_id) AS order_count, sum(units)::BIGINT AS units_sold,
        sum(line_total)::DECIMAL(31, 2) AS gross_sales
    FROM read_orders LEFT JOIN customer_rows USING (customer_id) LEFT JOIN catalogue USING (product_id)
    GROUP BY ALL
), sides AS (
    SELECT false AS is_new, * EXCLUDE (avg_line_total) FROM daily_summary UNION ALL SELECT true, * FROM restated
)
SELECT
    order_date, channel, category, order_currency,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change_kind,
    max(order_count) FILTER (NOT is_new) AS old_order_count, max(order_count) FILTER (is_new) AS new_order_count,
    max(units_sold) FILTER (NOT is_new) AS old_units_sold, max(units_sold) FILTER (is_new) AS new_units_sold,
    max(gross_sales) FILTER (NOT is_new) AS old_gross_sales, max(gross_sales) FILTER (is_new) AS new_gross_sales
FROM sides
GROUP BY 1, 2, 3, 4
HAVING (old_order_count, old_units_sold, old_gross_sales) IS DISTINCT
    FROM (new_order_count, new_units_sold, new_gross_sales)
