WITH growth(table_name, rows_before, rows_added, least, greatest) AS (
    SELECT 'payments', (SELECT count(*) FROM prior_payments), count(*), min(tripid), max(tripid) FROM keyed_trips
    UNION ALL
    SELECT 'admin', (SELECT count(*) FROM prior_admin), count(*), min(tripid), max(tripid) FROM keyed_trips
    UNION ALL
    SELECT 'trips', (SELECT count(*) FROM prior_trips), count(*), min(tripid), max(tripid) FROM trips_dimension
)
SELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after,
       first_id + least AS first_new_id, first_id + greatest AS last_new_id
FROM growth, (SELECT coalesce(max(key_value) + 1, 0) AS first_id FROM stored_keys WHERE table_name LIKE 'prior%')
