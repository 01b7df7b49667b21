SELECT p.locationid AS pulocationid, count(*) AS long_records, count(DISTINCT file_id) AS files,
       max(TRY_CAST(trip_distance AS DOUBLE)) AS max_distance
FROM csv_named
JOIN zones p ON p.locationid = TRY_CAST(pulocationid AS DECIMAL(38, 18))
JOIN zones d ON d.locationid = TRY_CAST(dolocationid AS DECIMAL(38, 18))
WHERE TRY_CAST(trip_distance AS DOUBLE) > 10
  AND regexp_full_match(trip_distance || ' ' || pulocationid || ' ' || dolocationid || ' ',
                        '([+-]?\d+(\.\d+)?([eE][+-]?\d+)? ){3}')
GROUP BY 1
