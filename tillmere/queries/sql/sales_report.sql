WITH amounts AS (
    SELECT *, [
        format('{}${:,}.{:02d}', if(amount < 0, '-', ''), floor(round(abs(amount), 2))::BIGINT,
            (round(abs(amount), 2) % 1 * 100)::INT)
        FOR amount IN [coalesce(gross_sales, 0), coalesce(avg_line_total, 0)]
    ] AS money
    FROM published_summary
)
SELECT
    row_position, coalesce(order_date::VARCHAR, '') AS order_date, coalesce(channel, '') AS channel,
    coalesce(category, '') AS category, format('{:,}', order_count) AS order_count,
    format('{:,}', coalesce(units_sold, 0)) AS units_sold, money[1] AS gross_sales, money[2] AS avg_line_total
FROM amounts
