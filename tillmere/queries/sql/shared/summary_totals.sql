SELECT
    coalesce(sum(gross_sales), 0)::DECIMAL(38, 2) AS total_sales,
    coalesce(sum(order_count), 0)::BIGINT AS total_orders,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    count(*) AS gold_rows
FROM daily_summary
