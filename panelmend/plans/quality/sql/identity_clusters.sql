WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, ssn_digits
    FROM cells
    WHERE length(ssn_digits) = 9 AND ssn_digits <> repeat(ssn_digits[1], 9)
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM holdings a JOIN holdings b ON a.ssn_digits = b.ssn_digits AND a.customer_id <> b.customer_id
), reachable AS (
    SELECT customer_id, customer_id AS other FROM records WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON other = here
)
SELECT customer_id AS id_do_cliente, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
