WITH delivered AS (
    SELECT row_number() OVER () AS tripid, pulocationid, dolocationid,
           total_amount::VARCHAR::DECIMAL(20, 2) AS total
    FROM (SELECT DISTINCT * EXCLUDE (file_id, ehail_fee) FROM csv_accepted)
    WHERE COLUMNS(*) IS NOT NULL
      AND abs(COLUMNS(* EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
                                 pulocationid, dolocationid))) < 2147483648
      AND regexp_full_match(COLUMNS('lpep'),
              '(19|20|21)\d\d-\d\d-\d\d \d\d:\d\d:\d\d|\d\d/\d\d/(19|20|21)\d\d \d\d:\d\d:\d\d [AP]M')
      AND try_strptime(COLUMNS('lpep'), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) IS NOT NULL
),
lookup AS (
    SELECT * FROM export_locations
    WHERE export_id = (SELECT export_id FROM valid_exports ORDER BY exported_at DESC, export_id DESC LIMIT 1)
),
named AS (
    SELECT DISTINCT tripid, total, p.zone, d.zone
    FROM delivered JOIN lookup p ON p.locationid = pulocationid JOIN lookup d ON d.locationid = dolocationid
)
SELECT 'payments' AS table_name, count(*) AS row_count, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue FROM delivered
UNION ALL SELECT 'admin', count(*), NULL FROM delivered
UNION ALL SELECT 'trips', count(*), coalesce(sum(total), 0)::DECIMAL(20, 2) FROM named
UNION ALL SELECT 'locations', count(*), NULL FROM lookup
