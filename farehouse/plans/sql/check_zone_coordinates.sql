SELECT *, (SELECT count(*) FROM clean_trips WHERE locationid IN (pulocationid, dolocationid)) AS trips
FROM (
    SELECT locationid, "zone", latitude, longitude,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
                THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
                     + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ^ 2)))
           END AS km_from_centre
    FROM zones, (SELECT quantile_disc(latitude, 0.5) AS lat, quantile_disc(longitude, 0.5) AS lon FROM zones)
)
WHERE km_from_centre IS NULL OR km_from_centre > 100
