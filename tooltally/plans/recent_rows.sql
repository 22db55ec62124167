SELECT * FROM publisher_earnings WHERE earning_dt > DATE '2018-06-28'
