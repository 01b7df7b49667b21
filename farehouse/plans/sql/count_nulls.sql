SELECT column_name, null_count, missing_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_trips) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
JOIN gaps USING (column_name)
WHERE table_name = 'raw_trips'
