SELECT sha256(content) AS digest, first(file_id ORDER BY received_at, file_id) AS first_file_id,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM trip_files
WHERE content <> ''
GROUP BY content
HAVING count(*) > 1
