SELECT pickup_month, count(*) AS trips, sum(total)::DECIMAL(20, 2) AS revenue,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM rides GROUP BY 1
