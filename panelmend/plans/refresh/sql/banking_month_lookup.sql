SELECT * FROM prior_banking WHERE mes = 'December'
