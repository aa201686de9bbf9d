SELECT src, row_no, ssn_digits AS ssn, s_age AS age, s_num_of_loan AS num_of_loan,
    s_num_of_delayed_payment AS num_of_delayed_payment
FROM cells
