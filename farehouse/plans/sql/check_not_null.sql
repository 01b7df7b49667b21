SELECT 'not_null' AS check_name, *, observed = 0 AS passed FROM stored_nulls
