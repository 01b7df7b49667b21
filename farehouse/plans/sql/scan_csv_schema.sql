SELECT * FROM csv_accepted
