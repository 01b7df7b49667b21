WITH released AS (
    SELECT 'old' AS version, 'payments' AS table_name, tripid AS key_value, total_amount FROM prior_payments
    UNION ALL SELECT 'old', 'trips', tripid, NULL FROM prior_trips
    UNION ALL SELECT 'old', 'admin', tripid, NULL FROM prior_admin
    UNION ALL SELECT 'old', 'locations', locationid, NULL FROM zones
    UNION ALL SELECT 'new', 'payments', tripid, total_amount FROM keyed_trips
    UNION ALL SELECT 'new', 'trips', tripid, NULL FROM trips_dimension
    UNION ALL SELECT 'new', 'admin', tripid, NULL FROM keyed_trips
    UNION ALL SELECT 'new', 'locations', locationid, NULL FROM locations
),
figures AS (
    SELECT version, table_name, count(*) AS row_count, count(DISTINCT key_value) AS distinct_keys,
           sum(CASE WHEN abs(total_amount) < 2147483648 THEN total_amount::VARCHAR::DECIMAL(20, 2) END) AS revenue
    FROM released GROUP BY ALL
),
readers AS (
    SELECT moment, if(moment = 'republished', 'new', 'old') AS version,
           unnest(['payments', 'trips', 'admin', 'locations']) AS table_name
    FROM unnest(['published', 'stopped', 'republished', 'pinned', 'rolled_back']) AS moments(moment)
)
SELECT moment, table_name, coalesce(row_count, 0) AS row_count, coalesce(distinct_keys, 0) AS distinct_keys,
       if(table_name = 'payments', coalesce(revenue, 0), NULL)::DECIMAL(20, 2) AS revenue
FROM readers LEFT JOIN figures USING (version, table_name)
