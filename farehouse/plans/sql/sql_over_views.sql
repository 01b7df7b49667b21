SELECT tripid, pickup_location, dropoff_location, distance, total_amount
FROM prior_payments JOIN prior_trips USING (tripid)
WHERE distance > 10 AND NOT isnan(distance)
