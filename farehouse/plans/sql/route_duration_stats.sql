SELECT pulocationid, dolocationid, p.zone AS pickup_location, d.zone AS dropoff_location, count(*) AS trips,
       min(duration_s) AS min_s, quantile_disc(duration_s, 0.5) AS median_s, quantile_disc(duration_s, 0.9) AS p90_s,
       max(duration_s) AS max_s, avg(duration_s) AS mean_s
FROM rides JOIN zones p ON p.locationid = pulocationid JOIN zones d ON d.locationid = dolocationid
WHERE duration_s > 0
GROUP BY 1, 2, 3, 4
