SELECT pulocationid, dolocationid, count(*) AS trips, (sum(partners) // 2)::BIGINT AS pairs,
       count(*) FILTER (partners > 0) AS shareable
FROM (SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup_time
                               RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING) - 1 AS partners
      FROM clean_trips WHERE total_amount > 0)
GROUP BY 1, 2
HAVING pairs > 0
