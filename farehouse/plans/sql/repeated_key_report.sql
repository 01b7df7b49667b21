SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
       count(DISTINCT whole) > 1 AS conflicting
FROM (SELECT 'prior_payments' AS table_name, tripid AS key_value, dense_rank() OVER (ORDER BY t) AS whole FROM prior_payments t
      UNION ALL SELECT 'prior_trips', tripid, dense_rank() OVER (ORDER BY t) FROM prior_trips t
      UNION ALL SELECT 'prior_admin', tripid, dense_rank() OVER (ORDER BY t) FROM prior_admin t
      UNION ALL SELECT 'raw_locations', locationid, dense_rank() OVER (ORDER BY t) FROM raw_locations t)
GROUP BY 1, 2
HAVING count(*) > 1
