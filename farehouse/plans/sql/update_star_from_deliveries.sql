WITH records AS (
    SELECT min(received_at::DATE) AS loaded_on, a.* EXCLUDE (file_id, ehail_fee)
    FROM csv_accepted a JOIN trip_files USING (file_id)
    GROUP BY ALL
),
delivered AS (
    SELECT *, strptime(lpep_pickup_datetime, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) AS pickup_time,
           strptime(lpep_dropoff_datetime, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) AS dropoff_time
    FROM records
    WHERE COLUMNS(*) IS NOT NULL
      AND abs(COLUMNS(* EXCLUDE (loaded_on, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
                                 pulocationid, dolocationid))) < 2147483648
      AND regexp_full_match(COLUMNS('lpep'),
              '(19|20|21)\d\d-\d\d-\d\d \d\d:\d\d:\d\d|\d\d/\d\d/(19|20|21)\d\d \d\d:\d\d:\d\d [AP]M')
      AND try_strptime(COLUMNS('lpep'), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) IS NOT NULL
),
day_ends AS (
    SELECT locationid, exported_at::DATE AS day, arg_max("zone", exported_at) AS name FROM observations GROUP BY ALL
),
first_known AS (SELECT locationid, min(day) AS day FROM day_ends GROUP BY ALL),
keyed AS (
    SELECT row_number() OVER (
               ORDER BY loaded_on, pickup_time, dropoff_time, vendorid, store_and_fwd_flag, ratecodeid, pulocationid,
                        dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
                        tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type,
                        congestion_surcharge) - 1 AS tripid, delivered.*,
           CASE WHEN p.day IS NOT NULL AND d.day IS NOT NULL THEN greatest(loaded_on, p.day, d.day) END AS named_on
    FROM delivered
    LEFT JOIN first_known p ON p.locationid = pulocationid
    LEFT JOIN first_known d ON d.locationid = dolocationid
)
SELECT tripid, loaded_on, named_on, pickup_time, p.name AS pickup_location, d.name AS dropoff_location,
       trip_distance AS distance, total_amount
FROM keyed
ASOF LEFT JOIN day_ends p ON p.locationid = pulocationid AND named_on >= p.day
ASOF LEFT JOIN day_ends d ON d.locationid = dolocationid AND named_on >= d.day
