SELECT tripid, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type, trip_type, congestion_surcharge
FROM keyed_trips
