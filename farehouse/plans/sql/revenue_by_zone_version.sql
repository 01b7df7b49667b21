SELECT pulocationid, "zone", service_zone, count(*) AS trips, sum(total)::DECIMAL(20, 2) AS revenue,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM rides ASOF LEFT JOIN observations ON locationid = pulocationid AND pickup_time >= exported_at
GROUP BY 1, 2, 3
