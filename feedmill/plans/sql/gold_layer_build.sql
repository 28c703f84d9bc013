-- The control totals of the five Gold tables.
-- uses: gold_daily_revenue, gold_product_performance, gold_inventory_health
-- uses: gold_customer_summary, gold_executive_kpis
SELECT table_name, count(is_row) AS row_count, sum(revenue) AS revenue, sum(units)::BIGINT AS units
FROM (
    VALUES ('daily_revenue'), ('product_performance'), ('inventory_health'), ('customer_summary'),
        ('executive_kpis')
) AS gold_tables (table_name)
LEFT JOIN (
    SELECT 'daily_revenue', true, total_revenue, total_units_sold FROM gold_daily_revenue
    UNION ALL
    SELECT 'product_performance', true, total_revenue, total_units_sold
    FROM gold_product_performance
    UNION ALL
    SELECT 'inventory_health', true, NULL, units_sold_period FROM gold_inventory_health
    UNION ALL
    SELECT 'customer_summary', true, total_spend, NULL FROM gold_customer_summary
    UNION ALL
    SELECT 'executive_kpis', true, total_revenue, total_units_sold FROM gold_executive_kpis
) AS gold_rows (table_name, is_row, revenue, units) USING (table_name)
GROUP BY table_name
