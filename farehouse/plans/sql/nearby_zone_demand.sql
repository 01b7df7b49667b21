WITH own AS (SELECT *, (SELECT count(*) FROM clean_trips WHERE pulocationid = locationid) AS pickups FROM zones)
SELECT a.locationid, (count(*) - 1)::INT AS neighbours, a.pickups AS own_pickups, sum(b.pickups)::BIGINT AS area_pickups,
       a.pickups > 0 AND a.pickups = max(b.pickups) AS local_peak
FROM own a JOIN own b
  ON sin(radians(a.latitude - b.latitude) / 2) ^ 2
     + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
     <= sin(2 / 6371 / 2) ^ 2
GROUP BY a.locationid, a.pickups
