WITH earlier AS (
    SELECT file_path, file_bytes FROM raw_files
    WHERE uploaded_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC)
)
SELECT
    file_path AS relative_path,
    CASE
        WHEN e.file_bytes IS NULL THEN 'added' WHEN e.file_bytes = t.file_bytes THEN 'unchanged' ELSE 'replaced'
    END AS sync_action,
    size, sha256
FROM raw_tree t LEFT JOIN earlier e USING (file_path)
