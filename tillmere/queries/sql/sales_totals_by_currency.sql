SELECT
    order_currency, coalesce(sum(gross_sales), 0)::DECIMAL(38, 2) AS total_sales,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units, count(*) AS gold_rows,
    sum(order_count)::BIGINT AS summed_orders,
    (SELECT count(DISTINCT order_id) FROM silver_lines s WHERE s.order_currency IS NOT DISTINCT
        FROM g.order_currency) AS distinct_orders
FROM daily_summary g
GROUP BY order_currency
