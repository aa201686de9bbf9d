WITH RECURSIVE numbers AS (
    SELECT name[3:] AS column_name, value
    FROM (SELECT n_age, n_num_of_delayed_payment, n_num_credit_card, n_num_bank_accounts, n_interest_rate FROM cells)
        UNPIVOT (value FOR name IN (COLUMNS(*)))
), passes AS (
    SELECT column_name, 0 AS n_rounds, list(value) AS kept, count(*) AS n_all FROM numbers GROUP BY column_name
    UNION ALL
    SELECT column_name, n_rounds + 1, list_filter(kept, lambda v: abs(v - mean) <= reach) AS closer, n_all
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) AS reach FROM passes)
    WHERE reach > 0 AND len(closer) < len(kept)
)
SELECT column_name, n_rounds, len(kept) AS n_kept, n_all - len(kept) AS n_removed, list_min(kept) AS lower_bound,
    list_max(kept) AS upper_bound, list_avg(kept) AS kept_mean
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY column_name)
