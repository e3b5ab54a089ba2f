WITH lines AS (
    SELECT
        t.iso_time::DATE AS order_date, o.channel, p.category, o.currency AS order_currency, o.order_id,
        q.whole AS units, q.whole::DECIMAL(19, 0) * n.price AS line_total
    FROM good_records o
    LEFT JOIN times t ON t.text = o.order_timestamp
    LEFT JOIN numbers q ON q.text = o.quantity
    LEFT JOIN numbers n ON n.text = o.unit_price
    LEFT JOIN customer_rows c ON c.customer_id = o.customer_id
    LEFT JOIN product_rows p ON p.product_id = o.product_id
)
SELECT
    order_date, channel, category, order_currency, count(DISTINCT order_id) AS order_count,
    sum(units)::BIGINT AS units_sold, sum(line_total)::DECIMAL(31, 2) AS gross_sales,
    (((gross_sales * 10000000)::HUGEINT // count(line_total))::DECIMAL(30, 0) * 0.0000001)::DECIMAL(25,
        6) AS avg_line_total
FROM lines
GROUP BY 1, 2, 3, 4
