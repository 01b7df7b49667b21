SELECT r.submission_id AS reversal_id, c.submission_id AS charge_id, r.total AS amount
FROM submissions r
LEFT JOIN submissions c
  ON c.vendorid = r.vendorid AND c.pickup_time = r.pickup_time AND c.dropoff_time = r.dropoff_time
 AND c.pulocationid = r.pulocationid AND c.dolocationid = r.dolocationid AND c.total = -r.total
 AND c.received_at BETWEEN r.received_at - INTERVAL 48 HOUR AND r.received_at + INTERVAL 48 HOUR
WHERE r.total < 0
