SELECT file_path AS source_file, 'wrong_header' AS reason, lines[1] AS text
FROM order_files
WHERE header_status IN ('reordered', 'other')
UNION ALL
SELECT file_path, 'ragged_record', line
FROM (SELECT file_path, unnest(lines[2:]) AS line, unnest(records) AS f FROM order_files WHERE header_status = 'ok')
WHERE len(f) <> 9
UNION ALL
SELECT file_path, 'malformed_line', line
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM dated_files)
ANTI JOIN event_entries USING (file_path, line_number)
WHERE file_path LIKE 'web_events/%'
