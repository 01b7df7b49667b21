SELECT *, dropoffs - pickups AS net,
       (sum(dropoffs - pickups) OVER (PARTITION BY locationid ORDER BY hour_of_day))::BIGINT AS running_net
FROM (
    SELECT locationid, h::INT AS hour_of_day,
           (SELECT count(*) FROM clean_trips WHERE pulocationid = locationid AND hour(pickup_time) = h) AS pickups,
           (SELECT count(*) FROM clean_trips WHERE dolocationid = locationid AND hour(dropoff_time) = h) AS dropoffs
    FROM zones, range(24) hours(h)
)
