-- Each customer's current name and tier with their figures.
-- uses: customer_dedup, customer_totals
SELECT *
FROM (SELECT customer_id, customer_name, loyalty_tier FROM customer_dedup)
LEFT JOIN customer_totals USING (customer_id)
