WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM prior_payments) QUALIFY count(*) OVER (PARTITION BY tripid) = 1),
t AS (SELECT * FROM (SELECT DISTINCT * FROM prior_trips) QUALIFY count(*) OVER (PARTITION BY tripid) = 1),
a AS (SELECT * FROM (SELECT DISTINCT * FROM prior_admin) QUALIFY count(*) OVER (PARTITION BY tripid) = 1)
SELECT vendorid, date_trunc('month', pickup_time)::DATE AS pickup_month, code_label AS vendor_name, count(*) AS trips,
       count(*) FILTER (store_and_fwd = 'Y') / count(*) AS held_share,
       count(*) FILTER (payment_type = 4) / count(*) AS dispute_share,
       count(*) FILTER (distance > 10 AND NOT isnan(distance)) AS long_trips,
       sum(CASE WHEN abs(total_amount) < 2147483648 THEN total_amount ELSE 0 END::VARCHAR::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue
FROM p JOIN t USING (tripid) JOIN a USING (tripid)
LEFT JOIN trip_codes ON field_name = 'vendorid' AND code = vendorid
GROUP BY 1, 2, 3
