-- Rows and missing values of each landed feed.
-- uses: delivered_sales, delivered_inventory, delivered_customers
SELECT 'sales' AS feed, 'total_rows' AS metric, count(*) AS row_count FROM delivered_sales
UNION ALL SELECT 'sales', 'null_customer_id', count(*) - count(customer_id) FROM delivered_sales
UNION ALL SELECT 'sales', 'null_unit_price', count(*) - count(unit_price) FROM delivered_sales
UNION ALL SELECT 'inventory', 'total_rows', count(*) FROM delivered_inventory
UNION ALL SELECT 'inventory', 'null_supplier', count(*) - count(supplier) FROM delivered_inventory
UNION ALL SELECT 'customers', 'total_rows', count(*) FROM delivered_customers
UNION ALL SELECT 'customers', 'null_email', count(*) - count(email) FROM delivered_customers
UNION ALL SELECT 'customers', 'null_phone', count(*) - count(phone) FROM delivered_customers
