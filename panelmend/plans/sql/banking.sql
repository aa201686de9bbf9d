-- The banking table with the calendar number of the month.
SELECT *,
    list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'], mes) AS month_no
FROM prior_banking
