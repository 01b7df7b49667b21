SELECT tripid, coalesce(p.n, 0) AS payment_rows, coalesce(t.n, 0) AS trip_rows, coalesce(a.n, 0) AS admin_rows,
       CASE WHEN p.n IS NULL THEN 'no_payment' WHEN a.n IS NULL THEN 'no_admin' ELSE 'no_trip' END AS finding
FROM (SELECT tripid, count(*) AS n FROM prior_payments GROUP BY 1) p
FULL JOIN (SELECT tripid, count(*) AS n FROM prior_trips GROUP BY 1) t USING (tripid)
FULL JOIN (SELECT tripid, count(*) AS n FROM prior_admin GROUP BY 1) a USING (tripid)
WHERE tripid IS NOT NULL AND p.n + t.n + a.n IS NULL
