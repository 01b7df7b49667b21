SELECT * EXCLUDE (received_at, as_written, total, tip),
       count(*) OVER same_trip AS submissions,
       CASE WHEN EXISTS (
                SELECT 1 FROM clean_trips t
                WHERE t.vendorid = s.vendorid AND t.pickup_time = s.pickup_time
                  AND t.dropoff_time = s.dropoff_time AND t.pulocationid = s.pulocationid
                  AND t.dolocationid = s.dolocationid AND t.fare_amount = s.fare_amount)
            THEN 'replaced' ELSE 'inserted' END AS action
FROM submissions s
WINDOW same_trip AS (PARTITION BY vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, fare_amount)
QUALIFY row_number() OVER (same_trip ORDER BY received_at DESC, submission_id DESC) = 1
