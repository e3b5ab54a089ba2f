SELECT p.*, n.price,
    CASE
        WHEN lower(trim(active, E' \t\r\n')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(active, E' \t\r\n')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS is_active
FROM product_rows p
LEFT JOIN numbers n ON n.text = p.unit_price
