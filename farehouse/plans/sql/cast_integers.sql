SELECT column_name, outcome,
       CASE WHEN outcome IN ('exact', 'truncated') THEN trunc(value)::INT END AS int_value, count(*) AS row_count
FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'missing'
                   WHEN trunc(value) NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
                   WHEN trunc(value) = value THEN 'exact' ELSE 'truncated' END AS outcome
    FROM (SELECT unnest(['vendorid', 'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count',
                         'payment_type', 'trip_type']) AS column_name,
                 unnest([vendorid, ratecodeid, pulocationid, dolocationid, passenger_count,
                         payment_type, trip_type]) AS value
          FROM raw_trip_values)
)
GROUP BY ALL
