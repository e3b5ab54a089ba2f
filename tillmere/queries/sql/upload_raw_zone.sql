SELECT file_path AS relative_path, size, sha256, upload_count FROM raw_tree
