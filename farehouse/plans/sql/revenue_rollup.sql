SELECT CASE WHEN grouping(borough) = 1 THEN 'all' WHEN grouping(locationid) = 1 THEN 'borough'
            WHEN grouping(pickup_month) = 1 THEN 'zone' ELSE 'month' END AS "level",
       borough, locationid, pickup_month, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(fare), 0)::DECIMAL(20, 2) AS fares,
       coalesce(sum(tip), 0)::DECIMAL(20, 2) AS tips, coalesce(sum(toll), 0)::DECIMAL(20, 2) AS tolls
FROM rides JOIN zones ON locationid = pulocationid
GROUP BY ROLLUP (borough, locationid, pickup_month)
