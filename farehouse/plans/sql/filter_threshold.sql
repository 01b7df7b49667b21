SELECT * FROM clean_trips WHERE distance > 10
