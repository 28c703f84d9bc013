-- The orders, spend and purchase dates of each buyer.
-- uses: valid_sales
SELECT
    customer_id,
    count(sale_id) AS total_orders,
    sum(line_revenue) AS total_spend,
    CAST(sign(sum(line_revenue)) * 0.01 * (
        (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
        // (2 * count(line_revenue))
    ) AS DECIMAL(38, 2)) AS avg_order_value,
    min(sale_date) AS first_purchase,
    max(sale_date) AS last_purchase
FROM valid_sales
GROUP BY customer_id
