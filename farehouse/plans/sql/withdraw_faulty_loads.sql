WITH deliveries AS (
    SELECT as_written, received_at::DATE AS load_date,
           load_date IN (DATE '2021-01-12', DATE '2021-01-13', DATE '2021-01-14') AS withdrawn
    FROM feed_rows
),
fates AS (
    SELECT as_written, min(load_date) AS first_load, min(load_date) FILTER (NOT withdrawn) AS loaded_on,
           CASE WHEN bool_and(withdrawn) THEN 'removed' WHEN bool_or(withdrawn) THEN 'retained'
                ELSE 'untouched' END AS status
    FROM deliveries GROUP BY ALL
),
-- Trips are numbered by their values as they were sent, and then by the spelling of their times.
as_sent AS (SELECT DISTINCT ON (submission_id) * FROM trip_feed)
SELECT row_number() OVER (
           ORDER BY first_load, pickup_time, dropoff_time, s.vendorid, store_and_fwd, s.ratecodeid, s.pulocationid,
                    s.dolocationid, passenger_count, distance, s.fare_amount, s.extra, s.mta_tax, s.tip_amount,
                    s.tolls_amount, s.improvement_surcharge, s.total_amount, s.payment_type, s.trip_type,
                    s.congestion_surcharge, lpep_pickup_datetime LIKE '%M', lpep_dropoff_datetime LIKE '%M'
       ) - 1 AS tripid,
       status, loaded_on,
       status <> 'removed' AND t.pulocationid IN (SELECT locationid FROM zones)
                           AND t.dolocationid IN (SELECT locationid FROM zones) AS in_trips,
       pickup_time, t.pulocationid, t.dolocationid, t.total_amount
FROM feed_trips t JOIN fates USING (as_written) JOIN as_sent s USING (submission_id)
