SELECT * FROM trips_dimension
