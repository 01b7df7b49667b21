SELECT hour_start, year(hour_start)::INT AS "year", month(hour_start)::INT AS "month",
       day(hour_start)::INT AS "day", hour(hour_start)::INT AS "hour", isoyear(hour_start)::INT AS iso_year,
       week(hour_start)::INT AS iso_week, dayname(hour_start) AS weekday_name,
       isodow(hour_start) > 5 AS weekend, trips
FROM (SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS trips FROM clean_trips GROUP BY 1)
