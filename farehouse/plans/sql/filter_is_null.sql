SELECT * FROM prior_payments WHERE total_amount IS NULL
