-- The hundred known customers who spent most.
-- uses: customer_dedup, customer_totals
SELECT
    CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS spend_rank,
    customer_id, customer_name, loyalty_tier, email, phone, total_orders, total_spend, last_purchase
FROM customer_dedup
JOIN customer_totals USING (customer_id)
WHERE total_spend IS NOT NULL
QUALIFY spend_rank <= 100
