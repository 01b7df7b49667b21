WITH boroughs AS (SELECT DISTINCT borough FROM zones),
matrix AS (
    SELECT pickup_borough, dropoff_borough, count(total) AS trips, coalesce(sum(passengers), 0)::BIGINT AS passengers,
           coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT a.borough AS pickup_borough, b.borough AS dropoff_borough FROM boroughs a, boroughs b)
    LEFT JOIN (SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, passengers, total
               FROM rides JOIN zones p ON p.locationid = pulocationid JOIN zones d ON d.locationid = dolocationid)
        USING (pickup_borough, dropoff_borough)
    GROUP BY 1, 2
)
SELECT m.*, back.trips AS return_trips,
       m.trips / nullif(sum(m.trips) OVER (PARTITION BY m.pickup_borough), 0) AS origin_share
FROM matrix m JOIN matrix back ON back.pickup_borough = m.dropoff_borough AND back.dropoff_borough = m.pickup_borough
