SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       [name FOR name IN [
           CASE WHEN vendorid IS NULL OR isnan(vendorid) THEN 'vendorid' END,
           CASE WHEN nullif(lpep_pickup_datetime, '') IS NULL THEN 'lpep_pickup_datetime' END,
           CASE WHEN nullif(lpep_dropoff_datetime, '') IS NULL THEN 'lpep_dropoff_datetime' END,
           CASE WHEN nullif(store_and_fwd_flag, '') IS NULL THEN 'store_and_fwd_flag' END,
           CASE WHEN ratecodeid IS NULL OR isnan(ratecodeid) THEN 'ratecodeid' END,
           CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
           CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
           CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 'passenger_count' END,
           CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'trip_distance' END,
           CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'fare_amount' END,
           CASE WHEN extra IS NULL OR isnan(extra) THEN 'extra' END,
           CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 'mta_tax' END,
           CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 'tip_amount' END,
           CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 'tolls_amount' END,
           CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 'improvement_surcharge' END,
           CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'total_amount' END,
           CASE WHEN payment_type IS NULL OR isnan(payment_type) THEN 'payment_type' END,
           CASE WHEN trip_type IS NULL OR isnan(trip_type) THEN 'trip_type' END,
           CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 'congestion_surcharge' END
       ] IF name IS NOT NULL] AS missing_columns,
       [name FOR name IN [
           CASE WHEN NOT isnan(vendorid) AND abs(vendorid) >= 2147483648 THEN 'vendorid' END,
           CASE WHEN lpep_pickup_datetime <> '' AND pickup_time IS NULL THEN 'lpep_pickup_datetime' END,
           CASE WHEN lpep_dropoff_datetime <> '' AND dropoff_time IS NULL THEN 'lpep_dropoff_datetime' END,
           CASE WHEN NOT isnan(ratecodeid) AND abs(ratecodeid) >= 2147483648 THEN 'ratecodeid' END,
           CASE WHEN NOT isnan(passenger_count) AND abs(passenger_count) >= 2147483648 THEN 'passenger_count' END,
           CASE WHEN NOT isnan(trip_distance) AND abs(trip_distance) >= 2147483648 THEN 'trip_distance' END,
           CASE WHEN NOT isnan(fare_amount) AND abs(fare_amount) >= 2147483648 THEN 'fare_amount' END,
           CASE WHEN NOT isnan(extra) AND abs(extra) >= 2147483648 THEN 'extra' END,
           CASE WHEN NOT isnan(mta_tax) AND abs(mta_tax) >= 2147483648 THEN 'mta_tax' END,
           CASE WHEN NOT isnan(tip_amount) AND abs(tip_amount) >= 2147483648 THEN 'tip_amount' END,
           CASE WHEN NOT isnan(tolls_amount) AND abs(tolls_amount) >= 2147483648 THEN 'tolls_amount' END,
           CASE WHEN NOT isnan(improvement_surcharge) AND abs(improvement_surcharge) >= 2147483648 THEN 'improvement_surcharge' END,
           CASE WHEN NOT isnan(total_amount) AND abs(total_amount) >= 2147483648 THEN 'total_amount' END,
           CASE WHEN NOT isnan(payment_type) AND abs(payment_type) >= 2147483648 THEN 'payment_type' END,
           CASE WHEN NOT isnan(trip_type) AND abs(trip_type) >= 2147483648 THEN 'trip_type' END,
           CASE WHEN NOT isnan(congestion_surcharge) AND abs(congestion_surcharge) >= 2147483648 THEN 'congestion_surcharge' END
       ] IF name IS NOT NULL] AS unreadable_columns
FROM judged
WHERE source = 'raw' AND NOT complete
