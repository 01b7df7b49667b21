SELECT *, row_number() OVER ranking AS "position",
       (sum(revenue) OVER ranking)::DOUBLE / sum(revenue) OVER () AS cumulative_share,
       (sum(revenue) OVER ranking - revenue) * 5 < sum(revenue) OVER () * 4 AS in_top_80
FROM (SELECT pulocationid, dolocationid, count(*) AS trips, sum(total)::DECIMAL(20, 2) AS revenue FROM rides GROUP BY 1, 2)
WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, pulocationid, dolocationid)
