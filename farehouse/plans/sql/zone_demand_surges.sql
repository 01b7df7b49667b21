WITH daily AS (
    SELECT pulocationid, pickup_date, sum(n)::BIGINT AS pickups, first(pickup_hour ORDER BY n DESC, pickup_hour) AS peak_hour
    FROM (SELECT pulocationid, pickup_date, pickup_hour, count(*) AS n FROM rides WHERE year(pickup_date) = 2020 GROUP BY ALL)
    GROUP BY 1, 2
)
SELECT pulocationid, pickup_date, pickups, earlier / 28 AS baseline, pickups / nullif(earlier / 28, 0) AS ratio, peak_hour
FROM (SELECT *, (SELECT coalesce(sum(pickups), 0) FROM daily e
                 WHERE e.pulocationid = d.pulocationid
                   AND e.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date - 1) AS earlier
      FROM daily d)
WHERE pickup_date >= DATE '2020-01-29' AND pickups >= 3 AND pickups * 28 >= earlier * 3
