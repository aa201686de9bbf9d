SELECT src, row_no, minimum_code::INT AS payment_of_min_amount FROM cells
