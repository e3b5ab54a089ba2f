WITH versions AS (
    SELECT product_id, changed_at AT TIME ZONE 'UTC' AS valid_from, price, currency, category
    FROM product_changes LEFT JOIN numbers ON text = unit_price
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, changed_at)
    UNION ALL SELECT product_id, TIMESTAMP '0002-01-01 (BC)', price, currency, category FROM product_master
)
SELECT
    order_id, l.product_id, any_time AS order_timestamp, units AS quantity, l.price AS order_unit_price,
    l.currency AS order_currency, v.price AS list_price, v.currency AS list_currency, category,
    if(l.currency = v.currency, units::DECIMAL(19, 0) * (v.price - l.price), NULL)::DECIMAL(22, 2) AS discount
FROM accepted_lines l
ASOF LEFT JOIN versions v ON v.product_id = l.product_id AND v.valid_from <= l.any_time
WHERE any_time IS NOT NULL
