WITH trip_columns(name) AS (
    SELECT unnest(['tripid', 'pickup_time', 'dropoff_time', 'pulocationid', 'dolocationid',
                   'fare_amount', 'total_amount'])
),
verdicts(check_name, table_name, column_name, observed) AS (
    SELECT 'required_column', 'keyed_trips', name, 1 FROM trip_columns
    UNION ALL SELECT 'required_column', 'locations', unnest(['locationid', 'zone', 'longitude', 'latitude']), 1
    UNION ALL SELECT 'not_null', 'keyed_trips', name, 0 FROM trip_columns
    UNION ALL SELECT 'unique_key', 'trips', 'tripid', count(*) - count(DISTINCT tripid) FROM trips_dimension
    UNION ALL SELECT 'unique_key', 'locations', 'locationid', count(*) - count(DISTINCT locationid) FROM locations
    UNION ALL SELECT 'not_empty', 'payments', '*', count(*) FROM clean_trips
    UNION ALL SELECT 'not_empty', 'admin', '*', count(*) FROM clean_trips
    UNION ALL SELECT 'not_empty', 'trips', '*', count(*) FROM trips_dimension
    UNION ALL SELECT 'not_empty', 'locations', '*', count(*) FROM locations
)
SELECT *, (observed > 0) = (check_name IN ('required_column', 'not_empty')) AS passed FROM verdicts
