SELECT src, row_no, valid_age::DOUBLE AS age, valid_cards AS num_credit_card, valid_late AS num_of_delayed_payment
FROM cells
