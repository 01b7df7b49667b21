SELECT 'not_empty' AS check_name, table_name, '*' AS column_name, row_count AS observed, row_count > 0 AS passed
FROM stored_sizes
