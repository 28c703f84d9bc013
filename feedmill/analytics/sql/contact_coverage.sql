-- How many customers of each city can be reached, and how.
-- uses: customer_dedup
SELECT
    city,
    count(*) AS customers,
    count(email) AS with_email,
    count(phone) AS with_phone,
    count(email || phone) AS full_contact,
    count(*) - count(coalesce(email, phone)) AS unreachable,
    full_contact / customers AS full_contact_share
FROM customer_dedup
GROUP BY city
