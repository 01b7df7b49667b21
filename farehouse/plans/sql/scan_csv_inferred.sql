SELECT file_id, "position"::INT AS "position", column_name,
       CASE WHEN count(record_no) = 0
                 OR bool_or(NOT regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'string'
            WHEN bool_and(coalesce(regexp_full_match(cell, '[+-]?\d+'), false)
                          AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(record_no) AS record_count, count(record_no) - count(cell) AS missing_count
FROM (SELECT file_id, generate_subscripts(header, 1) AS "position", unnest(header) AS column_name FROM csv_headers)
LEFT JOIN (SELECT file_id, record_no, generate_subscripts(vals, 1) AS "position", unnest(vals) AS cell
           FROM csv_records WHERE fits_header) USING (file_id, "position")
GROUP BY file_id, "position", column_name
