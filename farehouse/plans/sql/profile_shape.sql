SELECT table_name, row_count, count(*)::INT AS column_count FROM shapes JOIN gaps USING (table_name) GROUP BY 1, 2
