-- The current record of each customer.
-- uses: silver_customers
SELECT *
FROM silver_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingested_at DESC, customer_name, email, city, signup_date, loyalty_tier, phone
) = 1
