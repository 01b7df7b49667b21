SELECT pickup_time, dropoff_time, pulocationid, dolocationid, "zone" AS pickup_location
FROM clean_trips JOIN zones ON locationid = pulocationid
