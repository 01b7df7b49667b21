WITH spans AS (
    SELECT borough, pickup_time, dropoff_time FROM rides JOIN zones ON locationid = pulocationid
    WHERE duration_s BETWEEN 1 AND 86400
),
-- The count can only peak when a trip starts or at midnight.
instants AS (
    SELECT borough, pickup_time AS instant FROM spans
    UNION SELECT borough, date_trunc('day', dropoff_time) FROM spans
),
counts AS (
    SELECT i.borough, instant, count(*) AS under_way
    FROM instants i JOIN spans s ON s.borough = i.borough AND pickup_time <= instant AND instant < dropoff_time
    GROUP BY 1, 2
)
SELECT borough, instant::DATE AS service_date, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM counts GROUP BY 1, 2
