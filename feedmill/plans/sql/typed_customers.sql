-- Loaded and newly delivered customer records, standardised, each beside the row as it was sent.
-- uses: delivered_customers
SELECT
    customer_id,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(full_name, ' ')), ' ')], ' '
    ) AS customer_name,
    CASE WHEN email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%'
        THEN lower(trim(email, ' ')) END AS email,
    city,
    CAST(CASE
        WHEN contains(signup_date, '0000') THEN NULL
        WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(signup_date, '%Y-%m-%d')
    END AS DATE) AS signup_date,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(loyalty_tier), ' ')], ' '
    ) AS loyalty_tier,
    _ingested_at,
    CASE WHEN regexp_full_match(phone, '\D*(\d\D*){7}')
        THEN regexp_replace(regexp_replace(phone, '\D', '', 'g'), '...', '\0-') END AS phone,
    is_delivery,
    sent
FROM (
    SELECT *, false AS is_delivery FROM raw_customers
    UNION ALL BY NAME
    SELECT *, true AS is_delivery FROM delivered_customers
) AS sent
