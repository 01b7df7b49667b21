WITH receipts AS (
    SELECT DISTINCT submission_id, trunc(vendorid)::INT AS vendorid, received_at FROM trip_feed
    WHERE abs(vendorid) < 2147483648
)
SELECT *, (SELECT count(*) FROM receipts r
           WHERE r.vendorid = o.vendorid AND received_at >= first_after
             AND received_at < first_after + INTERVAL 10 MINUTE) AS backlog
FROM (SELECT vendorid, lag(received_at) OVER (PARTITION BY vendorid ORDER BY received_at) AS last_before,
             received_at AS first_after
      FROM receipts) o
WHERE first_after > last_before + INTERVAL 60 MINUTE
