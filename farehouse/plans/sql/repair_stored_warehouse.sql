WITH versions AS (
    SELECT 'payments' AS table_name, tripid, copies
    FROM (SELECT *, count(*) AS copies FROM prior_payments GROUP BY ALL)
    UNION ALL SELECT 'trips', tripid, copies FROM (SELECT *, count(*) AS copies FROM prior_trips GROUP BY ALL)
    UNION ALL SELECT 'admin', tripid, copies FROM (SELECT *, count(*) AS copies FROM prior_admin GROUP BY ALL)
)
SELECT table_name,
       CASE WHEN tripid IS NULL THEN 'no_id'
            WHEN tripid IN (SELECT tripid FROM versions GROUP BY table_name, tripid HAVING count(*) > 1) THEN 'conflict'
            WHEN tripid NOT IN (SELECT tripid FROM prior_payments WHERE tripid IS NOT NULL) THEN 'no_payment'
            WHEN tripid NOT IN (SELECT tripid FROM prior_admin WHERE tripid IS NOT NULL) THEN 'no_admin'
            ELSE 'kept' END AS outcome,
       sum(copies)::BIGINT AS stored_rows, count(*) AS written_rows
FROM versions
GROUP BY 1, 2
