SELECT time_text,
       CASE WHEN parsed IS NULL THEN 'unreadable' WHEN time_text LIKE '%/%' THEN 'twelve_hour' ELSE 'iso' END AS spelling,
       parsed, count(*) AS occurrences
FROM (SELECT unnest([lpep_pickup_datetime, lpep_dropoff_datetime]) AS time_text FROM raw_trips)
LEFT JOIN readings USING (time_text)
WHERE time_text IS NOT NULL
GROUP BY ALL
