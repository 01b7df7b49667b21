SELECT field_name, bad_value, count(*) AS trips, count(*) / (SELECT count(*) FROM clean_trips) AS "share"
FROM (UNPIVOT (SELECT COLUMNS(['vendorid', 'ratecodeid', 'payment_type', 'trip_type', 'store_and_fwd'])::VARCHAR
               FROM clean_trips) ON COLUMNS(*) INTO NAME field_name VALUE bad_value) used
WHERE CASE WHEN field_name = 'store_and_fwd' THEN bad_value NOT IN ('Y', 'N')
           ELSE NOT EXISTS (SELECT 1 FROM trip_codes c
                            WHERE c.field_name = used.field_name AND c.code::VARCHAR = bad_value) END
GROUP BY 1, 2
