WITH distinct_rows AS (SELECT * EXCLUDE (ehail_fee), count(*) AS copies FROM raw_trip_values GROUP BY ALL),
fates AS (
    SELECT date_trunc('month', p.parsed)::DATE AS pickup_month, copies,
           CASE WHEN has_gap THEN 'missing'
                WHEN p.parsed IS NULL OR d.parsed IS NULL
                     OR greatest(abs(vendorid), abs(ratecodeid), abs(passenger_count), abs(trip_distance),
                                 abs(fare_amount), abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount),
                                 abs(improvement_surcharge), abs(total_amount), abs(payment_type),
                                 abs(trip_type), abs(congestion_surcharge)) >= 2147483648 THEN 'unreadable'
                WHEN pulocationid IN (SELECT locationid FROM zones)
                     AND dolocationid IN (SELECT locationid FROM zones) THEN 'kept'
                ELSE 'unknown_zone' END AS fate
    FROM (SELECT *, false AS has_gap FROM distinct_rows WHERE COLUMNS(*) IS NOT NULL
          UNION ALL
          SELECT *, true FROM (FROM distinct_rows EXCEPT FROM distinct_rows WHERE COLUMNS(*) IS NOT NULL))
    LEFT JOIN readings p ON p.time_text = lpep_pickup_datetime
    LEFT JOIN readings d ON d.time_text = lpep_dropoff_datetime
)
SELECT pickup_month, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'unreadable') AS unreadable,
       count(*) FILTER (fate = 'unknown_zone') AS unknown_zone, count(*) FILTER (fate = 'kept') AS kept
FROM fates GROUP BY 1
