SELECT *, count(*) AS copies FROM raw_trip_values GROUP BY ALL
