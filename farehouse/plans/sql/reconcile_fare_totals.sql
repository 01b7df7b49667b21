SELECT vendorid, pickup_time, pulocationid, dolocationid, total, itemised,
       (total - itemised)::DECIMAL(20, 2) AS gap,
       CASE WHEN total - itemised = -congestion THEN 'congestion_left_out' ELSE 'other' END AS cause
FROM (
    SELECT *, congestion_surcharge::VARCHAR::DECIMAL(20, 2) AS congestion,
           (fare + tip + toll + congestion + extra::VARCHAR::DECIMAL(20, 2) + mta_tax::VARCHAR::DECIMAL(20, 2)
            + improvement_surcharge::VARCHAR::DECIMAL(20, 2))::DECIMAL(20, 2) AS itemised
    FROM rides
)
WHERE total <> itemised
