-- The rows that go into and come out of each Silver table.
-- uses: silver_sales, silver_inventory, silver_customers
SELECT
    'sales' AS table_name,
    (SELECT count(*) FROM raw_sales) AS rows_in,
    count(*) AS rows_out,
    count(*) FILTER (is_valid_record) AS rows_flagged
FROM silver_sales
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM raw_inventory), count(*), count(*) FILTER (is_low_stock)
FROM silver_inventory
UNION ALL
SELECT
    'customers', (SELECT count(*) FROM raw_customers), count(*), count(*) FILTER (has_full_contact)
FROM silver_customers
