WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM prior_trips) QUALIFY count(*) OVER (PARTITION BY tripid) = 1),
p AS (SELECT * FROM (SELECT DISTINCT * FROM prior_payments) QUALIFY count(*) OVER (PARTITION BY tripid) = 1)
SELECT t.*, p.* EXCLUDE (tripid, trip_type) FROM t JOIN p ON p.tripid = t.tripid
