-- Every customer record with its id's figures.
-- uses: silver_customers, customer_totals
SELECT * FROM silver_customers LEFT JOIN customer_totals USING (customer_id)
