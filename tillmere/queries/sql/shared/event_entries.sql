-- Each top-level key of each line that is one JSON object; an empty object has one row without a key.
-- DuckDB's parser also takes trailing commas, NaN and Infinity, which are ruled out here.
WITH numbered AS (
    SELECT file_path, folder_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM dated_files
    WHERE file_path LIKE 'web_events/%'
), objects AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE try(json_type(line)) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT file_path, folder_date, line_number, e.key, e.type, e.value ->> '$' AS text
FROM objects LEFT JOIN json_each(line) e ON true
QUALIFY 1 = row_number() OVER (PARTITION BY file_path, line_number, e.key ORDER BY e.id DESC)
