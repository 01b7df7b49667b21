SELECT * FROM keyed_trips
