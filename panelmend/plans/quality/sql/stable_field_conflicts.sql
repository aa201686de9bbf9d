WITH votes AS (
    SELECT column_name, customer_id, value, count(*) AS n_rows, count(value) AS n_votes
    FROM (
        SELECT customer_id, ssn_digits AS ssn, n_annual_income::VARCHAR AS annual_income,
            (n_num_bank_accounts + 0)::VARCHAR AS num_bank_accounts, (n_interest_rate + 0)::VARCHAR AS interest_rate,
            credit_score
        FROM cells
        WHERE customer_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
    GROUP BY ALL
), customers AS (
    SELECT column_name, customer_id, top, count(value) AS n_values, count(value) FILTER (n_votes = top) AS n_winners,
        sum(n_votes) AS n_known, sum(n_rows - n_votes) AS n_gaps
    FROM (SELECT *, max(n_votes) OVER (PARTITION BY column_name, customer_id) AS top FROM votes)
    GROUP BY ALL
)
SELECT column_name, count(*) FILTER (n_values > 1) AS n_conflicted, count(*) FILTER (n_winners > 1) AS n_tied,
    count(*) FILTER (n_values = 0) AS n_unknown, coalesce(sum(n_known - top), 0)::BIGINT AS cells_overwritten,
    coalesce(sum(n_gaps) FILTER (n_values > 0), 0)::BIGINT AS cells_filled
FROM (SELECT unnest(['ssn', 'annual_income', 'num_bank_accounts', 'interest_rate', 'credit_score']) AS column_name)
    LEFT JOIN customers USING (column_name)
GROUP BY ALL
