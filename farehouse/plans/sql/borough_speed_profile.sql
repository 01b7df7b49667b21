SELECT borough, weekend, pickup_hour, count(*) AS trips, sum(distance) * 3600 / sum(duration_s) AS mph,
       sum(distance) / sum(duration_s) / (sum(sum(distance)) OVER whole / sum(sum(duration_s)) OVER whole) AS relative_speed
FROM rides JOIN zones ON locationid = pulocationid
WHERE duration_s BETWEEN 60 AND 10800 AND distance > 0 AND distance <= 100
GROUP BY 1, 2, 3
WINDOW whole AS (PARTITION BY borough)
