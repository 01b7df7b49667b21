SELECT pulocationid, dolocationid, count(*) AS trips, straight_miles, quantile_disc(distance, 0.5) AS median_miles,
       median_miles / straight_miles AS detour_ratio
FROM (
    SELECT pulocationid, dolocationid, distance,
           2 * 3958.8 * asin(sqrt(greatest(0, least(1, sin(radians(p.latitude - d.latitude) / 2) ^ 2
               + cos(radians(p.latitude)) * cos(radians(d.latitude))
                 * sin(radians(p.longitude - d.longitude) / 2) ^ 2)))) AS straight_miles
    FROM clean_trips JOIN zones p ON p.locationid = pulocationid JOIN zones d ON d.locationid = dolocationid
)
WHERE distance > 0 AND straight_miles >= 0.5
GROUP BY pulocationid, dolocationid, straight_miles
