SELECT table_name, column_name, missing_count > 0 AS has_missing FROM gaps
