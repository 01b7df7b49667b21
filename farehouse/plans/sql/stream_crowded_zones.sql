SELECT period_start, period_start + INTERVAL 1 HOUR AS period_end,
       first(pulocationid ORDER BY n DESC, pulocationid) AS pulocationid, max(n) AS pickups, sum(n)::BIGINT AS all_pickups
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, pickup_time) - to_minutes(15 * back) AS period_start, pulocationid, count(*) AS n
      FROM timely_trips, range(4) quarters(back) GROUP BY 1, 2)
GROUP BY 1
