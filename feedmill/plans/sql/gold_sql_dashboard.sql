-- Each category's products and revenue, and the part of both that needs reordering.
-- uses: gold_product_performance, gold_inventory_health, gold_executive_kpis
WITH low AS (
    SELECT * FROM gold_inventory_health WHERE reorder_urgency IN ('OUT OF STOCK', 'REORDER NOW')
)
SELECT
    category,
    count(sold) AS products_sold,
    count(stocked) AS products_stocked,
    count(short) AS products_to_reorder,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(at_risk), 0) AS revenue_at_risk,
    CAST(coalesce(sum(revenue), 0) AS DOUBLE)
        / (SELECT nullif(kpis.total_revenue, 0) FROM gold_executive_kpis AS kpis) AS revenue_share
FROM (
    SELECT category, 1 AS sold, total_revenue AS revenue FROM gold_product_performance
    UNION ALL BY NAME SELECT category, 1 AS stocked FROM gold_inventory_health
    UNION ALL BY NAME SELECT category, 1 AS short FROM low
    UNION ALL BY NAME
    SELECT category, total_revenue AS at_risk
    FROM gold_product_performance SEMI JOIN low USING (product_id)
)
GROUP BY category
