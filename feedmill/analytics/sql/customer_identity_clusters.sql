-- The accounts joined by chains of shared contact details, by brute force.
-- uses: customer_dedup
WITH RECURSIVE accounts AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS email_holders FROM customer_dedup
),
links (one, other) AS (
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (email)
    WHERE a.email_holders <= 20
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (phone, customer_name)
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
