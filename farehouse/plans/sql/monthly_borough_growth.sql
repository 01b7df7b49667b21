WITH monthly AS (
    SELECT borough, pickup_month, sum(total)::DECIMAL(20, 2) AS revenue
    FROM rides JOIN zones ON locationid = pulocationid GROUP BY 1, 2
)
SELECT m.*, (rank() OVER (same_month ORDER BY m.revenue DESC))::INT AS revenue_rank,
       CASE WHEN sum(m.revenue) OVER same_month > 0 THEN m.revenue::DOUBLE / sum(m.revenue) OVER same_month END AS "share",
       CASE WHEN earlier.revenue > 0 THEN m.revenue::DOUBLE / earlier.revenue - 1 END AS growth
FROM monthly m
LEFT JOIN monthly earlier ON earlier.borough = m.borough AND earlier.pickup_month = m.pickup_month - INTERVAL 1 MONTH
WINDOW same_month AS (PARTITION BY m.pickup_month)
