SELECT
    coalesce(nullif(regexp_extract(file_path, '(?s)^(.*)/', 1), ''), '.') AS folder,
    string_split(file_path, '/')[-1] AS file_name,
    size
FROM raw_tree
