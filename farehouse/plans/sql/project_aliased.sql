SELECT pickup_time, p.zone AS pickup_location, p.borough AS pickup_borough,
       d.zone AS dropoff_location, d.borough AS dropoff_borough
FROM clean_trips JOIN zones p ON p.locationid = pulocationid JOIN zones d ON d.locationid = dolocationid
