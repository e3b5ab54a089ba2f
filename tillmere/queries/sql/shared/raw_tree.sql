WITH latest AS (
    SELECT file_path, file_bytes, count(*) OVER (PARTITION BY file_path) AS upload_count
    FROM raw_files
    WHERE NOT list_has_any(string_split(file_path, '/'), ['', '.', '..'])
    QUALIFY 1 = row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC)
), folders AS (
    SELECT unnest([array_to_string(segments[:depth], '/') FOR depth IN range(1, len(segments))]) AS file_path
    FROM (SELECT string_split(file_path, '/') AS segments FROM latest)
)
SELECT *, octet_length(file_bytes) AS size, sha256(file_bytes) AS sha256 FROM latest ANTI JOIN folders USING (file_path)
