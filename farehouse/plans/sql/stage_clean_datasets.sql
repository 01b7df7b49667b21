SELECT CASE WHEN table_name LIKE '%trips' THEN 'trips' ELSE 'locations' END AS dataset,
       split_part(table_name, '_', 1) AS stage, row_count, count(*)::INT AS column_count,
       count(*) FILTER (missing_count > 0)::INT AS columns_with_missing, repeated_rows
FROM shapes JOIN gaps USING (table_name)
GROUP BY ALL
