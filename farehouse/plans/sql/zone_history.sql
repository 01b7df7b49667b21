WITH numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY locationid ORDER BY exported_at))::INT AS version_no
    FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY locationid ORDER BY exported_at) AS changed
          FROM (SELECT *, (borough, "zone", service_zone, latitude, longitude) AS state FROM observations))
)
SELECT locationid, version_no, borough, "zone", service_zone, latitude, longitude, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY locationid ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY locationid, version_no, borough, "zone", service_zone, latitude, longitude
