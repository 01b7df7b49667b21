SELECT * RENAME (lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time,
                 store_and_fwd_flag AS store_and_fwd, passenger_count AS passengers, trip_distance AS distance)
FROM raw_trips
