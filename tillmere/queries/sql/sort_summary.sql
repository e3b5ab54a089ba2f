SELECT * EXCLUDE (row_position, processed_at) FROM published_summary ORDER BY row_position
