SELECT
    file_path AS relative_path, 'bronze_code/' || file_path AS target_path, size, sha256,
    'copied' AS status, NULL::VARCHAR AS error
FROM raw_tree
