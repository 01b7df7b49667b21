SELECT pickup_time, dropoff_time, pulocationid, dolocationid, "zone" AS dropoff_location
FROM clean_trips JOIN zones ON locationid = dolocationid
