SELECT * EXCLUDE (row_position) FROM published_summary
