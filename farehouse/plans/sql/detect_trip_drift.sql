-- Every day is compared with the baseline at every value that either of them has.
WITH sides AS (
    SELECT NULL::DATE AS load_date, * FROM clean_trips
    UNION ALL BY NAME
    SELECT received_at::DATE AS load_date, * FROM feed_trips
),
counts AS (
    SELECT load_date, cell.feature, cell.amount, cell.code, count(*) AS n
    FROM (
        SELECT load_date, unnest([
            {feature: 'distance', amount: distance + 0.0, code: NULL::BIGINT},
            {feature: 'duration', amount: date_diff('second', pickup_time, dropoff_time), code: NULL},
            {feature: 'fare_amount', amount: fare_amount + 0.0, code: NULL},
            {feature: 'total_amount', amount: total_amount + 0.0, code: NULL},
            {feature: 'pulocationid', amount: NULL, code: pulocationid},
            {feature: 'dolocationid', amount: NULL, code: dolocationid},
            {feature: 'passengers', amount: NULL, code: passengers},
            {feature: 'payment_type', amount: NULL, code: payment_type},
            {feature: 'pickup_hour', amount: NULL, code: hour(pickup_time)}]) AS cell
        FROM sides
    )
    GROUP BY ALL
),
paired AS (
    SELECT days.load_date, feature, amount, code,
           coalesce(sum(n) FILTER (counts.load_date IS NOT NULL), 0) AS n_day,
           coalesce(sum(n) FILTER (counts.load_date IS NULL), 0) AS n_stored
    FROM (SELECT DISTINCT load_date FROM counts WHERE load_date IS NOT NULL) days
    JOIN counts ON coalesce(counts.load_date, days.load_date) = days.load_date
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(n_day) OVER whole AS trips, sum(n_stored) OVER whole AS baseline_trips,
           sum(n_day) OVER so_far AS day_so_far, sum(n_stored) OVER so_far AS stored_so_far
    FROM paired
    WINDOW whole AS (PARTITION BY load_date, feature), so_far AS (PARTITION BY load_date, feature ORDER BY amount)
)
SELECT load_date, feature, trips::BIGINT AS trips, baseline_trips::BIGINT AS baseline_trips,
       CASE WHEN count(amount) > 0 THEN max(abs(day_so_far / trips - stored_so_far / baseline_trips))
            ELSE sum(abs(n_day / trips - n_stored / baseline_trips)) / 2 END AS drift
FROM shares
WHERE baseline_trips > 0
GROUP BY load_date, feature, trips, baseline_trips
