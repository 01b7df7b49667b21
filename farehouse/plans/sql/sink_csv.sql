SELECT * FROM prior_trips
