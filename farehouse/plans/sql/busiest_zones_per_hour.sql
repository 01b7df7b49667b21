SELECT weekday, pickup_hour, (row_number() OVER (slot ORDER BY pickups DESC, locationid))::INT AS "position",
       locationid, "zone", pickups, pickups / sum(pickups) OVER slot AS "share"
FROM (SELECT isodow(pickup_time)::INT AS weekday, pickup_hour, locationid, "zone", count(*) AS pickups
      FROM rides JOIN zones ON locationid = pulocationid GROUP BY ALL)
WINDOW slot AS (PARTITION BY weekday, pickup_hour)
QUALIFY "position" <= 3
