SELECT pulocationid, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS pickups,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, count(*) FILTER (pause_s > 600) OVER (PARTITION BY pulocationid ORDER BY pickup_time) AS spell
      FROM (SELECT *, date_diff('second', lag(pickup_time) OVER (PARTITION BY pulocationid ORDER BY pickup_time),
                                pickup_time) AS pause_s
            FROM timely_trips))
GROUP BY pulocationid, spell
HAVING count(*) > 1
