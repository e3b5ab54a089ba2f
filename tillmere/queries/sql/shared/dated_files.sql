-- The order and event files, each with the list of its lines that are not blank.
SELECT
    file_path, sha256,
    try_cast(regexp_replace(file_path, '(?s)^\w+/year=(\d+)/month=(\d+)/day=(\d+)/.*', '\1-\2-\3') AS DATE)
        AS folder_date,
    [line FOR line IN regexp_split_to_array(
        regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''), '\r\n|\r|\n'
    ) IF trim(line, ' ') <> ''] AS lines
FROM raw_tree
WHERE folder_date >= DATE '0001-01-01' AND (
    regexp_full_match(file_path, 'orders/year=\d{4}/month=\d\d/day=\d\d/[^_./][^/]*\.csv')
    OR regexp_full_match(file_path, 'web_events/year=\d{4}/month=\d\d/day=\d\d/[^_./][^/]*\.jsonl')
)
