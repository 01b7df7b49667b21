SELECT 'not_empty' AS check_name, table_name, '*' AS column_name, row_count AS observed, row_count > 0 AS passed
FROM stored_sizes
UNION ALL SELECT 'unique_key', table_name, column_name, row_count - key_count, row_count = key_count FROM stored_sizes
UNION ALL SELECT 'not_null', *, observed = 0 FROM stored_nulls
