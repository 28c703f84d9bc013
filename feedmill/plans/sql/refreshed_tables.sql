-- The rows of each table after a refresh from the landed files that was stopped
-- after Silver sales, and the run that wrote it.
-- uses: delivered_sales, delivered_inventory, delivered_customers, distinct_delivered_sales
WITH valid AS (SELECT * FROM distinct_delivered_sales WHERE is_valid_record),
stocked AS (SELECT DISTINCT product_id FROM delivered_inventory),
sold AS (SELECT DISTINCT product_id FROM valid)
SELECT 'bronze' AS layer, 'raw_sales' AS table_name, 1 AS written_in_run, count(*) AS row_count
FROM delivered_sales
UNION ALL SELECT 'bronze', 'raw_inventory', 1, count(*) FROM delivered_inventory
UNION ALL SELECT 'bronze', 'raw_customers', 1, count(*) FROM delivered_customers
UNION ALL SELECT 'silver', 'sales', 1, count(*) FROM distinct_delivered_sales
UNION ALL SELECT 'silver', 'inventory', 2, count(*) FROM stocked
UNION ALL SELECT 'silver', 'customers', 2, count(*) FROM delivered_customers
UNION ALL SELECT 'gold', 'daily_revenue', 2, count(DISTINCT sale_date) FROM valid
UNION ALL SELECT 'gold', 'product_performance', 2, count(*) FROM sold
UNION ALL SELECT 'gold', 'inventory_health', 2, count(*) FROM stocked
UNION ALL SELECT 'gold', 'customer_summary', 2, count(*) FROM delivered_customers
UNION ALL SELECT 'gold', 'executive_kpis', 2, 1
