SELECT pickup_time::DATE AS pickup_date, payment_type, count(*) AS trips,
       sum(total)::DECIMAL(20, 2) AS revenue, sum(tip)::DECIMAL(20, 2) AS tips
FROM feed_trips GROUP BY 1, 2
