WITH names AS (
    SELECT "zone" AS name, count(DISTINCT locationid) AS ids,
           CASE WHEN count(DISTINCT locationid) = 1 THEN any_value(locationid) END AS locationid,
           CASE WHEN count(DISTINCT borough) = 1 THEN any_value(borough) END AS borough
    FROM locations GROUP BY ALL
)
SELECT tripid, pickup_location,
       CASE WHEN p.ids = 1 THEN 'unique' WHEN p.ids > 1 THEN 'ambiguous'
            WHEN pickup_location <> '' THEN 'unknown' ELSE 'missing' END AS pickup_match,
       p.locationid AS pulocationid, p.borough AS pickup_borough, dropoff_location,
       CASE WHEN d.ids = 1 THEN 'unique' WHEN d.ids > 1 THEN 'ambiguous'
            WHEN dropoff_location <> '' THEN 'unknown' ELSE 'missing' END AS dropoff_match,
       d.locationid AS dolocationid, d.borough AS dropoff_borough
FROM prior_trips
LEFT JOIN names p ON p.name = pickup_location
LEFT JOIN names d ON d.name = dropoff_location
