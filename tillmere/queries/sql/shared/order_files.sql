-- Each order file with its header and its records as lists of fields.
WITH parsed AS (
    SELECT file_path, sha256, folder_date, lines, [
        [
            nullif(if(field LIKE '"%', replace(regexp_replace(field[2:], '"$', ''), '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] FOR line IN lines
    ] AS records,
    ['order_id', 'order_timestamp', 'customer_id', 'product_id', 'quantity', 'unit_price', 'currency',
        'payment_method', 'channel'] AS declared
    FROM dated_files
    WHERE file_path LIKE 'orders/%'
)
SELECT file_path, sha256, folder_date, lines, records[1] AS header, records[2:] AS records,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN header = declared THEN 'ok'
        WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
        ELSE 'other'
    END AS header_status
FROM parsed
