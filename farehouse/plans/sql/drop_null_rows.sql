-- ehail_fee is the one column that may go, and it does as long as no vendor fills it.
SELECT * FROM (SELECT * EXCLUDE (ehail_fee) FROM raw_trip_values) WHERE COLUMNS(*) IS NOT NULL
