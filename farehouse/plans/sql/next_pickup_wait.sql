SELECT dolocationid, count(*) AS dropoffs, count(*) FILTER (wait_s <= 3600) AS served,
       avg(wait_s) FILTER (wait_s <= 3600) AS mean_wait_s,
       quantile_disc(wait_s, 0.5) FILTER (wait_s <= 3600) AS median_wait_s
FROM (SELECT d.dolocationid, date_diff('second', d.dropoff_time, p.pickup_time) AS wait_s
      FROM clean_trips d ASOF LEFT JOIN clean_trips p
        ON p.pulocationid = d.dolocationid AND d.dropoff_time < p.pickup_time)
GROUP BY 1
