SELECT export_id, count(*) AS records, count(locationid) AS with_id FROM export_rows GROUP BY 1
