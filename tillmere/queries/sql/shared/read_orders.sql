-- Each order row as text, with its typed values and its reasons for rejection.
SELECT
    o.*, t.iso_time, t.any_time, q.whole AS units, p.price,
    (units::DECIMAL(19, 0) * p.price)::DECIMAL(21, 2) AS line_total,
    nullif(concat_ws(',',
        CASE WHEN coalesce(trim(o.customer_id, ' '), '') = '' THEN 'missing_customer' END,
        CASE WHEN units < 0 THEN 'negative_quantity' END,
        CASE WHEN o.quantity IS NOT NULL AND units IS NULL THEN 'bad_quantity' END,
        CASE WHEN o.unit_price IS NOT NULL AND p.price IS NULL THEN 'bad_price' END
    ), '') AS reasons
FROM order_rows o
LEFT JOIN times t ON t.text = o.order_timestamp
LEFT JOIN numbers q ON q.text = o.quantity
LEFT JOIN numbers p ON p.text = o.unit_price
