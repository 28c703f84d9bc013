-- The periods in which each customer held each loyalty tier.
-- uses: silver_customers
WITH loads AS (
    SELECT customer_id, loyalty_tier, _ingested_at AS valid_from
    FROM silver_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _ingested_at
        ORDER BY customer_name, email, city, signup_date, loyalty_tier, phone
    ) = 1
),
starts AS (
    SELECT *
    FROM loads
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1
        OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER history
)
SELECT
    customer_id,
    CAST(row_number() OVER periods AS INTEGER) AS version_no,
    loyalty_tier,
    valid_from,
    lead(valid_from) OVER periods AS valid_to,
    lead(valid_from) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY customer_id ORDER BY valid_from)
