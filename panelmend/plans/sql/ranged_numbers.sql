-- One row per record and range-checked column, with the upper valid bound and the doubtful range around it.
SELECT customer_id, 'age' AS column_name, n_age AS value, 56 AS bound, 50 AS low, 100 AS high FROM cells
UNION ALL
SELECT customer_id, 'num_credit_card', n_num_credit_card, 10, 8, 20 FROM cells
UNION ALL
SELECT customer_id, 'num_of_delayed_payment', n_num_of_delayed_payment, 28, 25, 30 FROM cells
