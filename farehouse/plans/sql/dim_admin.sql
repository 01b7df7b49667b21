SELECT tripid, vendorid, store_and_fwd, ratecodeid FROM keyed_trips
