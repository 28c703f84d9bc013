-- Monthly buyers and revenue by the loyalty tier held at the end of the day of sale.
-- uses: valid_sales, customer_tier_history
SELECT
    CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
    loyalty_tier,
    count(DISTINCT s.customer_id) AS buyers,
    count(*) AS sale_rows,
    sum(line_revenue) AS total_revenue
FROM valid_sales s
LEFT JOIN customer_tier_history h
    ON s.customer_id = h.customer_id
    AND CAST(valid_from AS DATE) <= sale_date
    AND sale_date < coalesce(CAST(valid_to AS DATE), DATE 'infinity')
GROUP BY ALL
