SELECT 'payments' AS table_name, count(*) AS row_count, 11 AS column_count FROM prior_payments
UNION ALL SELECT 'trips', count(*), 8 FROM prior_trips
UNION ALL SELECT 'admin', count(*), 4 FROM prior_admin
UNION ALL SELECT 'locations', count(*), 6 FROM raw_locations
