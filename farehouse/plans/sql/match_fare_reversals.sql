SELECT vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, abs(total) AS amount,
       count(*) FILTER (total > 0) AS charges, count(*) FILTER (total < 0) AS reversals,
       greatest(reversals - charges, 0) AS unmatched, sum(total)::DECIMAL(20, 2) AS net
FROM rides
GROUP BY 1, 2, 3, 4, 5, 6
HAVING reversals > 0
