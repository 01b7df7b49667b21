SELECT split_part(table_name, '_', 2) AS view_name, row_count FROM stored_sizes
