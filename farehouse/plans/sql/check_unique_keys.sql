SELECT 'unique_key' AS check_name, table_name, column_name, row_count - key_count AS observed,
       row_count = key_count AS passed
FROM stored_sizes
