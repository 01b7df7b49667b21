SELECT pulocationid, dolocationid, pickup_time, distance, fare,
       (4 * quantile_disc(fare, 0.75) OVER route - 3 * quantile_disc(fare, 0.25) OVER route)::DECIMAL(20, 2) AS fence
FROM rides
WHERE ratecodeid = 1 AND fare > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY count(*) OVER route >= 10 AND fare > fence
