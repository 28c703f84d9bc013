-- One row per person, with the last known value of each detail and the spend of all accounts.
-- uses: silver_customers, customer_dedup, customer_identity_clusters, valid_sales
WITH placeholders AS (
    SELECT email FROM customer_dedup WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 20
),
records AS (
    SELECT * REPLACE (
        if(email IN (FROM placeholders), NULL, email) AS email,
        if(replace(phone, phone[1], '') = '-', NULL, phone) AS phone,
        if(regexp_full_match(customer_name, '[\s\v\pZ]*'), NULL, customer_name) AS customer_name,
        if(regexp_full_match(city, '[\s\v\pZ]*'), NULL, city) AS city,
        if(regexp_full_match(loyalty_tier, '[\s\v\pZ]*'), NULL, loyalty_tier) AS loyalty_tier
    )
    FROM silver_customers
    JOIN customer_identity_clusters USING (customer_id)
),
details AS (
    SELECT
        cluster_id,
        count(DISTINCT customer_id) AS accounts,
        any_value(customer_name ORDER BY _ingested_at DESC, customer_name) AS customer_name,
        any_value(email ORDER BY _ingested_at DESC, email) AS email,
        any_value(phone ORDER BY _ingested_at DESC, phone) AS phone,
        any_value(city ORDER BY _ingested_at DESC, city) AS city,
        any_value(loyalty_tier ORDER BY _ingested_at DESC, loyalty_tier) AS loyalty_tier,
        min(signup_date) AS first_signup
    FROM records
    GROUP BY cluster_id
),
spend AS (
    SELECT
        cluster_id,
        count(sale_id) AS total_orders,
        sum(line_revenue) AS total_spend,
        max(sale_date) AS last_purchase
    FROM customer_identity_clusters
    LEFT JOIN valid_sales USING (customer_id)
    GROUP BY cluster_id
)
SELECT * FROM details JOIN spend USING (cluster_id)
