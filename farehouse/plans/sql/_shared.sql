-- Relations that the statements beside this file build on. They state the cleaning rules a second
-- time, in DuckDB and by other means than the Spark code, so that the two can be compared.
WITH
submitted AS (
    SELECT 'raw' AS source, NULL::BIGINT AS submission_id, NULL::TIMESTAMP AS received_at, * FROM raw_trips
    UNION ALL
    SELECT 'feed', * FROM trip_feed
),
-- A time is readable if writing it back in one of the two spellings gives the same text.
readings AS (
    SELECT time_text, parsed
    FROM (
        SELECT time_text, try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) AS parsed
        FROM (SELECT lpep_pickup_datetime AS time_text FROM submitted
              UNION SELECT lpep_dropoff_datetime FROM submitted)
    )
    WHERE year(parsed) BETWEEN 1900 AND 2199
      AND time_text IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'), strftime(parsed, '%m/%d/%Y %I:%M:%S %p'))
),
judged AS (
    SELECT *, pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
              AND coalesce(store_and_fwd_flag, '') <> ''
              AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
              AND len([x FOR x IN floats IF abs(x) < 2147483648]) = len(floats) AS complete
    FROM (
        SELECT s.*, p.parsed AS pickup_time, d.parsed AS dropoff_time,
               [vendorid, ratecodeid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
                tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
                trip_type, congestion_surcharge] AS floats
        FROM submitted s
        LEFT JOIN readings p ON p.time_text = s.lpep_pickup_datetime
        LEFT JOIN readings d ON d.time_text = s.lpep_dropoff_datetime
    )
),
-- The complete rows of both tables, typed. as_written tells one clean trip from another.
complete_rows AS (
    SELECT source, submission_id, received_at,
           (lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, pulocationid, dolocationid,
            [x + 0.0 FOR x IN floats])::VARCHAR AS as_written,
           trunc(vendorid)::INT AS vendorid, pickup_time, dropoff_time, store_and_fwd_flag AS store_and_fwd,
           trunc(ratecodeid)::INT AS ratecodeid, pulocationid, dolocationid,
           trunc(passenger_count)::INT AS passengers, trip_distance AS distance, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           trunc(payment_type)::INT AS payment_type, trunc(trip_type)::INT AS trip_type, congestion_surcharge
    FROM judged
    WHERE complete
),
clean_trips AS (
    SELECT DISTINCT ON (as_written) * EXCLUDE (source, submission_id, received_at, as_written)
    FROM complete_rows WHERE source = 'raw'
),
-- Clean trips with the derived values that reports use. Amounts go to cents through their text.
rides AS (
    SELECT *, date_diff('second', pickup_time, dropoff_time) AS duration_s,
           pickup_time::DATE AS pickup_date, date_trunc('month', pickup_time)::DATE AS pickup_month,
           hour(pickup_time)::INT AS pickup_hour, isodow(pickup_time) > 5 AS weekend,
           fare_amount::VARCHAR::DECIMAL(20, 2) AS fare, tip_amount::VARCHAR::DECIMAL(20, 2) AS tip,
           tolls_amount::VARCHAR::DECIMAL(20, 2) AS toll, total_amount::VARCHAR::DECIMAL(20, 2) AS total
    FROM clean_trips
),
keyed_trips AS (
    SELECT row_number() OVER (
               ORDER BY pickup_time, dropoff_time, vendorid, store_and_fwd, ratecodeid, pulocationid,
                        dolocationid, passengers, distance, fare_amount, extra, mta_tax, tip_amount,
                        tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type,
                        congestion_surcharge) - 1 AS tripid, *
    FROM clean_trips
),
locations AS (
    SELECT * FROM raw_locations
    WHERE locationid IS NOT NULL AND borough <> '' AND "zone" <> '' AND service_zone <> ''
      AND abs(latitude) < 2147483648 AND abs(longitude) < 2147483648
),
zones AS (
    SELECT DISTINCT ON (locationid) * FROM locations
    ORDER BY locationid, borough, "zone", service_zone, latitude, longitude
),
trips_dimension AS (
    SELECT DISTINCT tripid, pickup_time, dropoff_time, p.zone AS pickup_location,
           d.zone AS dropoff_location, distance, passengers, trip_type
    FROM keyed_trips
    JOIN locations p ON p.locationid = pulocationid
    JOIN locations d ON d.locationid = dolocationid
),
feed_rows AS (
    SELECT * EXCLUDE (source), total_amount::VARCHAR::DECIMAL(20, 2) AS total,
           tip_amount::VARCHAR::DECIMAL(20, 2) AS tip
    FROM complete_rows WHERE source = 'feed'
),
submissions AS (SELECT DISTINCT ON (submission_id) * FROM feed_rows),
-- Each clean feed trip with the first row that brought it.
feed_trips AS (SELECT DISTINCT ON (as_written) * FROM feed_rows ORDER BY as_written, received_at),
timely_trips AS (
    SELECT DISTINCT ON (as_written) * FROM feed_rows
    WHERE received_at BETWEEN pickup_time AND pickup_time + INTERVAL 48 HOUR
),
-- The records of the delivered CSV files, the header being record 0.
csv_lines AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS text
    FROM (
        SELECT file_id,
               [regexp_replace(line, '\r?\n$', '')
                FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+\n?')
                IF line <> chr(13) || chr(10)] AS texts
        FROM trip_files
    )
),
csv_cells AS (
    SELECT file_id, record_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)] AS cells
    FROM csv_lines
),
csv_headers AS (
    SELECT file_id, cells AS header, [lower(name) FOR name IN cells] AS names,
           list_has_all([lower(name) FOR name IN cells],
               ['vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
                'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance',
                'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge',
                'total_amount', 'payment_type', 'trip_type', 'congestion_surcharge']) AS usable
    FROM csv_cells WHERE record_no = 0
),
csv_records AS (
    SELECT *, len(cells) = len(header) AS fits_header,
           [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN cell END FOR cell IN cells] AS vals
    FROM csv_cells JOIN csv_headers USING (file_id)
    WHERE record_no > 0
),
csv_named AS (
    SELECT file_id, usable,
           vals[list_position(names, 'vendorid')] AS vendorid,
           vals[list_position(names, 'lpep_pickup_datetime')] AS lpep_pickup_datetime,
           vals[list_position(names, 'lpep_dropoff_datetime')] AS lpep_dropoff_datetime,
           vals[list_position(names, 'store_and_fwd_flag')] AS store_and_fwd_flag,
           vals[list_position(names, 'ratecodeid')] AS ratecodeid,
           vals[list_position(names, 'pulocationid')] AS pulocationid,
           vals[list_position(names, 'dolocationid')] AS dolocationid,
           vals[list_position(names, 'passenger_count')] AS passenger_count,
           vals[list_position(names, 'trip_distance')] AS trip_distance,
           vals[list_position(names, 'fare_amount')] AS fare_amount,
           vals[list_position(names, 'extra')] AS extra,
           vals[list_position(names, 'mta_tax')] AS mta_tax,
           vals[list_position(names, 'tip_amount')] AS tip_amount,
           vals[list_position(names, 'tolls_amount')] AS tolls_amount,
           vals[list_position(names, 'ehail_fee')] AS ehail_fee,
           vals[list_position(names, 'improvement_surcharge')] AS improvement_surcharge,
           vals[list_position(names, 'total_amount')] AS total_amount,
           vals[list_position(names, 'payment_type')] AS payment_type,
           vals[list_position(names, 'trip_type')] AS trip_type,
           vals[list_position(names, 'congestion_surcharge')] AS congestion_surcharge
    FROM csv_records WHERE fits_header
),
csv_accepted AS (
    SELECT file_id,
           TRY_CAST(vendorid AS DOUBLE) AS vendorid,
           lpep_pickup_datetime,
           lpep_dropoff_datetime,
           store_and_fwd_flag,
           TRY_CAST(ratecodeid AS DOUBLE) AS ratecodeid,
           TRY_CAST(pulocationid AS BIGINT) AS pulocationid,
           TRY_CAST(dolocationid AS BIGINT) AS dolocationid,
           TRY_CAST(passenger_count AS DOUBLE) AS passenger_count,
           TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
           TRY_CAST(fare_amount AS DOUBLE) AS fare_amount,
           TRY_CAST(extra AS DOUBLE) AS extra,
           TRY_CAST(mta_tax AS DOUBLE) AS mta_tax,
           TRY_CAST(tip_amount AS DOUBLE) AS tip_amount,
           TRY_CAST(tolls_amount AS DOUBLE) AS tolls_amount,
           TRY_CAST(ehail_fee AS DOUBLE) AS ehail_fee,
           TRY_CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
           TRY_CAST(total_amount AS DOUBLE) AS total_amount,
           TRY_CAST(payment_type AS DOUBLE) AS payment_type,
           TRY_CAST(trip_type AS DOUBLE) AS trip_type,
           TRY_CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge
    FROM csv_named
    WHERE usable
      AND len([x FOR x IN [vendorid, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance,
                           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                           improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge]
               IF NOT regexp_full_match(x, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')]) = 0
      AND len([x FOR x IN [pulocationid, dolocationid]
               IF x IS NOT NULL AND NOT coalesce(TRY_CAST(x AS BIGINT) = TRY_CAST(x AS DECIMAL(38, 18)), false)]) = 0
),
valid_exports AS (
    SELECT * FROM zone_files
    WHERE CASE WHEN NOT coalesce(json_valid(content), false) THEN false
               WHEN json_type(content) <> 'OBJECT' THEN false
               ELSE len([kind FOR kind IN json_type(content, '$.*') IF kind <> 'OBJECT']) = 0 END
),
export_rows AS (
    SELECT export_id, exported_at, row_label,
           max(CASE WHEN name = 'LocationID' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN if(cell::DOUBLE = trunc(cell::DOUBLE), TRY_CAST(cell AS BIGINT), NULL) END) AS locationid,
           max(CASE WHEN name = 'Borough' AND kind = 'VARCHAR' THEN cell END) AS borough,
           max(CASE WHEN name = 'Zone' AND kind = 'VARCHAR' THEN cell END) AS "zone",
           max(CASE WHEN name = 'service_zone' AND kind = 'VARCHAR' THEN cell END) AS service_zone,
           max(CASE WHEN name = 'latitude' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END) AS latitude,
           max(CASE WHEN name = 'longitude' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END) AS longitude
    FROM (
        SELECT export_id, exported_at, name, unnest(json_keys(cells)) AS row_label,
               unnest(json_type(cells, '$.*')) AS kind, unnest(json_extract_string(cells, '$.*')) AS cell
        FROM (SELECT export_id, exported_at, name, json_extract(content, '$.' || name) AS cells
              FROM valid_exports,
                   unnest(['LocationID', 'Borough', 'Zone', 'service_zone', 'latitude', 'longitude']) AS keys(name))
    )
    GROUP BY ALL
),
export_locations AS (
    SELECT * EXCLUDE (row_label) FROM export_rows
    WHERE locationid IS NOT NULL AND borough <> '' AND "zone" <> '' AND service_zone <> ''
      AND abs(latitude) < 2147483648 AND abs(longitude) < 2147483648
),
observations AS (
    SELECT DISTINCT ON (locationid, exported_at) * FROM export_locations
    ORDER BY locationid, exported_at, export_id DESC, borough, "zone", service_zone, latitude, longitude
),
-- The raw tables with every missing value as null.
raw_trip_values AS (
    SELECT
        if(isnan(vendorid), NULL, vendorid) AS vendorid,
        nullif(lpep_pickup_datetime, '') AS lpep_pickup_datetime,
        nullif(lpep_dropoff_datetime, '') AS lpep_dropoff_datetime,
        nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
        if(isnan(ratecodeid), NULL, ratecodeid) AS ratecodeid,
        pulocationid,
        dolocationid,
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(ehail_fee), NULL, ehail_fee) AS ehail_fee,
        if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(payment_type), NULL, payment_type) AS payment_type,
        if(isnan(trip_type), NULL, trip_type) AS trip_type,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge
    FROM raw_trips
),
raw_location_values AS (
    SELECT locationid, nullif(borough, '') AS borough, nullif("zone", '') AS "zone",
           nullif(service_zone, '') AS service_zone, if(isnan(latitude), NULL, latitude) AS latitude,
           if(isnan(longitude), NULL, longitude) AS longitude
    FROM raw_locations
),
stored_keys AS (
    SELECT 'prior_payments' AS table_name, tripid AS key_value FROM prior_payments
    UNION ALL SELECT 'prior_trips', tripid FROM prior_trips
    UNION ALL SELECT 'prior_admin', tripid FROM prior_admin
    UNION ALL SELECT 'raw_locations', locationid FROM raw_locations
),
stored_sizes AS (
    SELECT table_name, column_name,
           (SELECT count(*) FROM stored_keys k WHERE k.table_name = t.table_name) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_keys) k WHERE k.table_name = t.table_name) AS key_count
    FROM (VALUES ('prior_payments', 'tripid'), ('prior_trips', 'tripid'), ('prior_admin', 'tripid'),
                 ('raw_locations', 'locationid')) t(table_name, column_name)
),
stored_nulls AS (
    SELECT 'prior_payments' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['tripid', 'fare_amount', 'total_amount'])) FROM prior_payments)
          ON COLUMNS(*) INTO NAME column_name VALUE observed)
    UNION ALL
    SELECT 'prior_trips', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (distance, passengers, trip_type))) FROM prior_trips)
          ON COLUMNS(*) INTO NAME column_name VALUE observed)
),
-- Missing values per column of the trips and the lookup, before and after cleaning.
gaps AS (
    SELECT 'raw_trips' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_trip_values)
          ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'clean_trips' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_trips)
          ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'raw_locations' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_location_values)
          ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
    UNION ALL
    SELECT 'clean_locations' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM locations)
          ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
),
shapes AS (
    SELECT 'raw_trips' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trip_values)) AS repeated_rows
    FROM raw_trip_values
    UNION ALL
    SELECT 'clean_trips' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_trips)) AS repeated_rows
    FROM clean_trips
    UNION ALL
    SELECT 'raw_locations' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_location_values)) AS repeated_rows
    FROM raw_location_values
    UNION ALL
    SELECT 'clean_locations' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS repeated_rows
    FROM locations
)
