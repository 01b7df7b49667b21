SELECT *, records - accepted AS rejected
FROM (
    SELECT file_id, file_name,
           CASE WHEN header IS NULL THEN 'empty' WHEN usable THEN 'loaded' ELSE 'bad_header' END AS status,
           (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id) AS records,
           (SELECT count(*) FROM csv_accepted a WHERE a.file_id = f.file_id) AS accepted
    FROM trip_files f LEFT JOIN csv_headers USING (file_id)
)
