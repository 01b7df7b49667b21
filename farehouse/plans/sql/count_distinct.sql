SELECT table_name, column_name, key_count AS distinct_count FROM stored_sizes
