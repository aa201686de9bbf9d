SELECT src, row_no,
    coalesce(arg_max(valid_cards, step) OVER (PARTITION BY history ORDER BY step),
        arg_min(valid_cards, step) OVER (PARTITION BY history), 0) AS num_credit_card
FROM cells
