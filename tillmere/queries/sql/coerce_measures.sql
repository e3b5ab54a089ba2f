SELECT
    order_id, product_id, quantity, unit_price,
    coalesce(q.measure, 0) AS quantity_value, coalesce(p.measure, 0) AS unit_price_value
FROM order_rows
LEFT JOIN numbers q ON q.text = quantity
LEFT JOIN numbers p ON p.text = unit_price
