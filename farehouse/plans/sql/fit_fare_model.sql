WITH metered AS (
    SELECT vendorid, distance AS x, duration_s / 60 AS m, fare_amount AS y FROM rides
    WHERE ratecodeid = 1 AND fare_amount > 0 AND duration_s BETWEEN 60 AND 10800 AND distance > 0 AND distance <= 100
),
-- Each price is the slope of the fare on the part of its variable that the other doesn't explain.
residuals AS (
    SELECT *, x - regr_slope(x, m) OVER vendor * m AS own_x, m - regr_slope(m, x) OVER vendor * x AS own_m,
           coalesce(regr_r2(x, m) OVER vendor < 1 - 1e-12, false) AS identified
    FROM metered WINDOW vendor AS (PARTITION BY vendorid)
),
prices AS (
    SELECT vendorid, count(*) AS trips, regr_slope(y, own_x) FILTER (identified) AS per_mile,
           regr_slope(y, own_m) FILTER (identified) AS per_minute
    FROM residuals GROUP BY 1 HAVING count(*) >= 30
)
SELECT vendorid, trips, avg(y - per_mile * x - per_minute * m) AS base_fare, per_mile, per_minute,
       stddev_pop(y - per_mile * x - per_minute * m) AS rmse
FROM metered JOIN prices USING (vendorid)
GROUP BY vendorid, trips, per_mile, per_minute
