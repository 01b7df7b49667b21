WITH fitting AS (SELECT file_id, header, vals FROM csv_records WHERE fits_header),
layout AS (
    SELECT file_id, coalesce(list(name ORDER BY place) FILTER (filled = 0), []) AS dropped_columns,
           count(*) FILTER (filled > 0)::INT AS kept_columns
    FROM (SELECT file_id, place, name, count(cell) AS filled
          FROM (SELECT file_id, generate_subscripts(vals, 1) AS place, unnest(header) AS name,
                       unnest(vals) AS cell FROM fitting)
          GROUP BY ALL)
    GROUP BY file_id
)
SELECT file_id, count(*) AS record_count, count(DISTINCT vals) AS distinct_records, dropped_columns, kept_columns,
       count(DISTINCT vals) FILTER (kept_columns > 0 AND list_count(vals) = kept_columns) AS complete_records
FROM fitting JOIN layout USING (file_id)
GROUP BY file_id, dropped_columns, kept_columns
