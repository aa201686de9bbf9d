-- Each history's most frequent values; the smallest wins a tie.
WITH votes AS (
    SELECT *,
        count(name_text) OVER (PARTITION BY history, name_text) AS for_name,
        count(ssn_digits) OVER (PARTITION BY history, ssn_digits) AS for_ssn,
        count(occupation_text) OVER (PARTITION BY history, occupation_text) AS for_occupation,
        count(income) OVER (PARTITION BY history, income) AS for_income,
        count(accounts) OVER (PARTITION BY history, accounts) AS for_accounts,
        count(n_interest_rate) OVER (PARTITION BY history, n_interest_rate) AS for_rate,
        count(loans) OVER (PARTITION BY history, loans) AS for_loans,
        count(mix_text) OVER (PARTITION BY history, mix_text) AS for_mix,
        count(behaviour_text) OVER (PARTITION BY history, behaviour_text) AS for_behaviour,
        count(credit_score) OVER (PARTITION BY history, credit_score) AS for_score
    FROM cells
)
SELECT history,
    first(name_text ORDER BY for_name DESC, name_text) AS usual_name,
    first(ssn_digits ORDER BY for_ssn DESC, ssn_digits) AS usual_ssn,
    first(occupation_text ORDER BY for_occupation DESC, occupation_text) AS usual_occupation,
    first(income ORDER BY for_income DESC, income) AS usual_income,
    first(accounts ORDER BY for_accounts DESC, accounts) AS usual_accounts,
    first(n_interest_rate ORDER BY for_rate DESC, n_interest_rate) AS usual_rate,
    first(loans ORDER BY for_loans DESC, loans) AS usual_loans,
    first(mix_text ORDER BY for_mix DESC, mix_text) AS usual_mix,
    first(behaviour_text ORDER BY for_behaviour DESC, behaviour_text) AS usual_behaviour,
    first(credit_score ORDER BY for_score DESC, credit_score) AS usual_score
FROM votes
GROUP BY history
