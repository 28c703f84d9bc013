-- Customers, buyers and spend by current loyalty tier.
-- uses: customer_dedup, valid_sales
SELECT
    loyalty_tier,
    count(DISTINCT c.customer_id) AS customers,
    count(DISTINCT s.customer_id) AS buyers,
    count(sale_id) AS total_orders,
    sum(line_revenue) AS total_spend,
    CAST(sign(sum(line_revenue)) * 0.01 * (
        (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
        // (2 * count(line_revenue))
    ) AS DECIMAL(38, 2)) AS avg_order_value
FROM customer_dedup c
LEFT JOIN valid_sales s ON s.customer_id = c.customer_id
GROUP BY loyalty_tier
