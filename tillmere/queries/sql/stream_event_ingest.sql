SELECT DISTINCT * EXCLUDE (folder_date, source_file) FROM good_event_lines
