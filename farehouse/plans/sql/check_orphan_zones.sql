SELECT "role", locationid,
       CASE WHEN locationid IN (SELECT locationid FROM raw_locations) THEN 'incomplete' ELSE 'absent' END AS reason,
       count(*) AS trips, sum(total)::DECIMAL(20, 2) AS revenue,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM (SELECT 'pickup' AS "role", pulocationid AS locationid, * FROM rides
      UNION ALL SELECT 'dropoff', dolocationid, * FROM rides)
WHERE locationid NOT IN (SELECT locationid FROM zones)
GROUP BY 1, 2
