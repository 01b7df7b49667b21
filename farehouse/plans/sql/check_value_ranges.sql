SELECT vendorid, "rule", count(*) FILTER (broken) AS violations, count(*) AS trips, NOT bool_or(broken) AS passed
FROM (UNPIVOT (SELECT vendorid, total_amount < 0 AS negative_total, distance <= 0 AS no_distance,
                      distance > 100 AS huge_distance, duration_s <= 0 AS no_duration,
                      duration_s > 10800 AS huge_duration, passengers <= 0 AS no_passengers,
                      year(pickup_time) <> 2020 AS outside_year
               FROM rides) ON COLUMNS(* EXCLUDE (vendorid)) INTO NAME "rule" VALUE broken)
GROUP BY 1, 2
