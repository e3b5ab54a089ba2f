-- Every distinct numeric text, read as a quantity, as a price and as a measure.
WITH texts AS (
    SELECT quantity AS text FROM raw_orders
    UNION SELECT unit_price FROM raw_orders
    UNION SELECT unnest([quantity, unit_price]) FROM good_records
    UNION SELECT unit_price FROM raw_products
    UNION SELECT unit_price FROM product_updates
), shaped AS (
    SELECT text, trim(text, E' \t\r\n') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN
            if(abs(try_cast(bare AS DOUBLE)) < 1e-7, '0', bare)
        END AS number
    FROM texts
)
SELECT
    text,
    CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS INT) END AS whole,
    try_cast(number AS DECIMAL(10, 2)) AS price,
    try_cast(number AS DECIMAL(38, 6)) AS measure
FROM shaped
