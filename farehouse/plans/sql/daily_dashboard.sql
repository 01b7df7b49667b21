SELECT *, (sum(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY pickup_date))::DECIMAL(20, 2) AS revenue_ytd,
       trips / nullif(lag(trips, 7) OVER (ORDER BY pickup_date), 0) - 1 AS week_change
FROM (
    SELECT pickup_date, count(total) AS trips, coalesce(sum(passengers), 0)::BIGINT AS passengers,
           coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(tip), 0)::DECIMAL(20, 2) AS tips
    FROM (SELECT DATE '2020-01-01' + n::INT AS pickup_date FROM range(366) days(n)) LEFT JOIN rides USING (pickup_date)
    GROUP BY 1
)
