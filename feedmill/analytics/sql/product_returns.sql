-- Returned units per product, traced to the same customer's latest purchase.
-- uses: valid_sales
WITH bought AS (
    SELECT product_id, customer_id, sale_date, quantity FROM valid_sales WHERE quantity > 0
),
returned AS (
    SELECT
        product_id,
        -CAST(quantity AS BIGINT) AS units,
        -line_revenue AS refund,
        sale_date - (
            SELECT max(b.sale_date)
            FROM bought b
            WHERE (b.product_id, b.customer_id) = (s.product_id, s.customer_id)
                AND b.sale_date <= s.sale_date
        ) AS days
    FROM valid_sales s
    WHERE quantity < 0 AND product_id IS NOT NULL
)
SELECT
    product_id,
    CAST(coalesce(any_value(total), 0) AS BIGINT) AS units_bought,
    CAST(sum(units) AS BIGINT) AS units_returned,
    sum(refund) AS refunded,
    sum(units) / any_value(total) AS return_rate,
    CAST(coalesce(sum(units) FILTER (days IS NULL), 0) AS BIGINT) AS untraced_units,
    sum(units * days) / sum(units) FILTER (days IS NOT NULL) AS mean_days_to_return
FROM returned
LEFT JOIN (SELECT product_id, sum(quantity) AS total FROM bought GROUP BY ALL) USING (product_id)
GROUP BY product_id
