SELECT pickup_time, duration_s, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       (SELECT code_label FROM trip_codes WHERE field_name = 'vendorid' AND code = vendorid) AS vendor_name,
       (SELECT code_label FROM trip_codes WHERE field_name = 'ratecodeid' AND code = ratecodeid) AS rate_name,
       (SELECT code_label FROM trip_codes WHERE field_name = 'payment_type' AND code = payment_type) AS payment_name,
       (SELECT code_label FROM trip_codes WHERE field_name = 'trip_type' AND code = trip_type) AS trip_type_name,
       distance, total_amount
FROM rides
LEFT JOIN zones p ON p.locationid = pulocationid
LEFT JOIN zones d ON d.locationid = dolocationid
