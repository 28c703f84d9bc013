-- The customer summary without the details of those inactive since July 2023.
-- uses: gold_customer_summary, silver_customers, valid_sales
WITH accounts AS (
    SELECT
        customer_id,
        max(_ingested_at) < '2023-07-01' AND customer_id NOT IN (
            SELECT customer_id FROM valid_sales WHERE sale_date >= '2023-07-01'
        ) AS expired,
        count(full_name) + count(email) + count(phone) + count(city) AS sent
    FROM raw_customers
    GROUP BY customer_id
),
cleaned AS (
    SELECT customer_id, count(customer_name) + count(email) + count(phone) + count(city) AS known
    FROM silver_customers
    GROUP BY customer_id
)
SELECT
    summary.* REPLACE (
        if(expired, NULL, customer_name) AS customer_name,
        if(expired, NULL, email) AS email,
        if(expired, NULL, city) AS city,
        if(expired, NULL, phone) AS phone,
        if(expired, false, has_full_contact) AS has_full_contact
    ),
    coalesce(expired, false) AS is_erased,
    if(expired, 0, sent) AS bronze_details,
    if(expired, 0, known) AS silver_details
FROM gold_customer_summary AS summary
LEFT JOIN accounts USING (customer_id)
LEFT JOIN cleaned USING (customer_id)
