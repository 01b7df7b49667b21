SELECT passengers, trip_type, weekend, count(*) AS trips, sum(total)::DECIMAL(20, 2) AS revenue,
       quantile_disc(distance, 0.5) AS median_distance, avg((payment_type = 1)::INT) AS card_share
FROM rides
GROUP BY CUBE (passengers, trip_type, weekend)
HAVING count(*) > 0
