-- Revenue by month, category and store, with all subtotals.
-- uses: valid_sales, silver_inventory
SELECT
    sale_month,
    category,
    store_id,
    grouping(sale_month) = 1 AS all_months,
    grouping(category) = 1 AS all_categories,
    grouping(store_id) = 1 AS all_stores,
    sum(line_revenue) AS total_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    count(sale_id) AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM valid_sales)
LEFT JOIN silver_inventory USING (product_id)
GROUP BY CUBE (sale_month, category, store_id)
HAVING count(*) > 0
