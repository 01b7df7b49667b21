SELECT pickup_date, count(*) FILTER (on_time) AS trips_at_7am,
       coalesce(sum(total) FILTER (on_time), 0)::DECIMAL(20, 2) AS revenue_at_7am,
       count(*) AS trips_final, sum(total)::DECIMAL(20, 2) AS revenue_final, max(received_at) AS last_arrival
FROM (SELECT *, pickup_time::DATE AS pickup_date, received_at <= pickup_time::DATE + 1 + TIME '07:00' AS on_time
      FROM feed_trips)
GROUP BY 1
HAVING NOT bool_and(on_time)
