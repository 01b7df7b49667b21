SELECT 'trip_files' AS source, file_id AS source_id, name AS column_name,
       coalesce(list_contains(header, name), false) AS passed
FROM trip_files LEFT JOIN csv_headers USING (file_id),
     unnest(['lpep_pickup_datetime', 'lpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
             'fare_amount', 'total_amount']) AS required(name)
UNION ALL
SELECT 'zone_files', export_id, name, coalesce(list_contains(json_keys(v.content), name), false)
FROM zone_files LEFT JOIN valid_exports v USING (export_id),
     unnest(['LocationID', 'Zone', 'longitude', 'latitude']) AS required(name)
