SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS submissions,
       count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (NOT coalesce(lpep_pickup_datetime <> '' AND lpep_dropoff_datetime <> ''
                                     AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                                     AND NOT isnan(fare_amount) AND NOT isnan(total_amount), false)) AS missing_required,
       count(*) FILTER ((pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT locationid FROM zones))
                        OR (dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT locationid FROM zones))) AS unknown_zone,
       missing_required = 0 AS passed
FROM (SELECT DISTINCT ON (submission_id) * FROM judged WHERE source = 'feed')
GROUP BY 1
