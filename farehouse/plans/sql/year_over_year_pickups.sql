SELECT "zone", month_of_year::INT AS month_of_year, coalesce(stored.n, 0) AS trips_2019,
       coalesce(loaded.n, 0) AS trips_2020, coalesce(loaded.n, 0) / stored.n - 1 AS change
FROM (SELECT pickup_location AS "zone", month(pickup_time) AS month_of_year, count(DISTINCT tripid) AS n
      FROM prior_trips WHERE year(pickup_time) = 2019 AND pickup_location IS NOT NULL AND tripid IS NOT NULL
      GROUP BY 1, 2) stored
FULL JOIN (SELECT "zone", month(pickup_time) AS month_of_year, count(*) AS n
           FROM clean_trips JOIN zones ON locationid = pulocationid
           WHERE year(pickup_time) = 2020 AND dolocationid IN (SELECT locationid FROM zones)
           GROUP BY 1, 2) loaded USING ("zone", month_of_year)
