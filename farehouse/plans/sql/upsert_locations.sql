WITH merged AS (
    SELECT DISTINCT ON (locationid) *
    FROM (SELECT * FROM zones UNION ALL BY NAME SELECT * FROM observations)
    ORDER BY locationid, exported_at DESC NULLS LAST
)
SELECT m.* EXCLUDE (exported_at),
       CASE WHEN z.locationid IS NULL THEN 'new'
            WHEN (m.borough, m.zone, m.service_zone, m.latitude, m.longitude)
               = (z.borough, z.zone, z.service_zone, z.latitude, z.longitude) THEN 'same'
            ELSE 'changed' END AS status
FROM merged m LEFT JOIN zones z ON z.locationid = m.locationid
