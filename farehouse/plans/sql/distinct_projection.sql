SELECT DISTINCT vendorid, store_and_fwd, ratecodeid FROM prior_admin
