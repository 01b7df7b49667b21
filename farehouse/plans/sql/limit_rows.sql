SELECT * FROM prior_payments ORDER BY ALL NULLS LAST LIMIT 10
