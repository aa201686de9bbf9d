SELECT changed_at::DATE AS change_day, count(*) AS n_updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
    count(*) - count(customer_id) AS n_no_customer, count(*) - count(valid_age) AS n_bad_age,
    count(*) - count(valid_cards) AS n_bad_cards, count(*) - count(valid_late) AS n_bad_late_payments
FROM feed
WHERE changed_at IS NOT NULL
GROUP BY ALL
