SELECT 'raw_trips' AS table_name, count(*) AS row_count FROM raw_trips
UNION ALL SELECT 'trip_feed', count(*) FROM trip_feed
UNION ALL SELECT table_name, row_count FROM stored_sizes WHERE table_name LIKE 'prior%'
