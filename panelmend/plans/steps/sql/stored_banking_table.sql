SELECT * FROM prior_banking
