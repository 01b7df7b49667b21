SELECT pickup_hour, CASE WHEN distance <= 2 THEN 'short' WHEN distance <= 10 THEN 'medium' ELSE 'long' END AS distance_band,
       count(*) AS trips, avg((tip > 0)::INT) AS tipped_share, sum(tip)::DOUBLE / sum(fare) AS tip_rate,
       quantile_disc(tip::DOUBLE / fare, 0.5) AS median_tip_rate
FROM rides
WHERE payment_type = 1 AND fare > 0
GROUP BY 1, 2
