WITH cells AS (
    SELECT 'raw_trips' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_trip_values) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'raw_locations', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_location_values) ON COLUMNS(*) INTO NAME column_name VALUE cell)
),
declared AS (
    SELECT *, CASE WHEN column_name LIKE '%locationid' THEN 'bigint'
                   WHEN regexp_matches(column_name, 'lpep|flag|borough|zone') THEN 'string'
                   ELSE 'double' END AS data_type
    FROM gaps JOIN shapes USING (table_name) WHERE table_name LIKE 'raw%'
),
frequencies AS (
    SELECT table_name, column_name,
           CASE WHEN data_type = 'double' AND cell = '-0.0' THEN '0.0' ELSE cell END AS cell, count(*) AS n
    FROM cells JOIN declared USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, data_type, row_count, missing_count,
       count(cell) + (missing_count > 0)::INT AS distinct_count, coalesce(max(n), 0) AS top_count,
       min(TRY_CAST(cell AS DOUBLE)) FILTER (data_type <> 'string') AS min_number,
       max(TRY_CAST(cell AS DOUBLE)) FILTER (data_type <> 'string') AS max_number,
       min(cell) FILTER (data_type = 'string') AS min_text, max(cell) FILTER (data_type = 'string') AS max_text
FROM declared LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, row_count, missing_count
