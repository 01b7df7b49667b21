SELECT vendorid, store_and_fwd = 'Y' AS held, count(*) AS submissions,
       quantile_disc(lag_s, 0.5) AS median_lag_s, quantile_disc(lag_s, 0.99) AS p99_lag_s,
       count(*) FILTER (lag_s > 86400) AS over_a_day, count(*) FILTER (lag_s < 0) AS negative_lags
FROM (SELECT *, date_diff('second', dropoff_time, date_trunc('second', received_at)) AS lag_s FROM submissions)
GROUP BY 1, 2
