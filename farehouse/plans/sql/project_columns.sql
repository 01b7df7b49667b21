SELECT pickup_time, dropoff_time, pulocationid, dolocationid, fare_amount, total_amount FROM clean_trips
