SELECT date_trunc('hour', pickup_time) AS hour_start, pulocationid, "zone", count(*) AS pickups,
       sum(passengers)::BIGINT AS passengers, sum(total)::DECIMAL(20, 2) AS revenue
FROM feed_trips JOIN zones ON locationid = pulocationid
GROUP BY 1, 2, 3
