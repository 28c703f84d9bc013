-- The current customers over loaded and delivered records, and who really changed.
-- uses: typed_customers, customer_dedup
WITH latest AS (
    SELECT
        * EXCLUDE (is_delivery, sent),
        email IS NOT NULL AND phone IS NOT NULL AS has_full_contact
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY _ingested_at DESC, customer_name, email, city, signup_date, loyalty_tier, phone
    ) = 1
)
SELECT
    n.*,
    CASE
        WHEN o.customer_id IS NULL THEN 'inserted'
        WHEN (n.customer_name, n.email, n.city, n.signup_date, n.loyalty_tier, n.phone)
            IS DISTINCT FROM
            (o.customer_name, o.email, o.city, o.signup_date, o.loyalty_tier, o.phone)
            THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM latest n
LEFT JOIN customer_dedup o ON o.customer_id = n.customer_id
