SELECT submission_id, pickup_time, p.zone AS pickup_location, d.zone AS dropoff_location, distance, total_amount
FROM submissions JOIN zones p ON p.locationid = pulocationid JOIN zones d ON d.locationid = dolocationid
WHERE distance > 10
