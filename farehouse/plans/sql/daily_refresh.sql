WITH received AS (
    SELECT received_at::DATE AS load_date, count(*) AS received, count(*) FILTER (NOT complete) AS incomplete
    FROM judged WHERE source = 'feed' GROUP BY 1
),
added AS (
    SELECT received_at::DATE AS load_date, count(*) AS added, sum(total) AS revenue
    FROM feed_trips
    WHERE as_written NOT IN (SELECT as_written FROM complete_rows WHERE source = 'raw')
    GROUP BY 1
)
SELECT load_date, received, incomplete, received - incomplete - coalesce(added, 0) AS already_loaded,
       coalesce(added, 0) AS added, coalesce(revenue, 0)::DECIMAL(20, 2) AS added_revenue,
       ((SELECT count(*) FROM clean_trips) + sum(coalesce(added, 0)) OVER (ORDER BY load_date))::BIGINT AS warehouse_trips
FROM received LEFT JOIN added USING (load_date)
