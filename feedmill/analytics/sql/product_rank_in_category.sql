-- Revenue ranks within each category and overall.
-- uses: gold_product_performance
SELECT
    product_id,
    product_name,
    category,
    total_revenue,
    rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS category_rank,
    rank() OVER (ORDER BY total_revenue DESC) AS overall_rank,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY category), 0)::DOUBLE
        AS category_share
FROM gold_product_performance
