SELECT tripid, pickup_location, dropoff_location, t.distance, total_amount
FROM trips_dimension t JOIN keyed_trips USING (tripid)
WHERE t.distance > 10
ORDER BY 1, 2, 3
LIMIT 10
