-- The vendor columns of each feed, and the rows that its Bronze table starts with.
SELECT 'sales' AS feed, count(*) AS loaded_rows, [
    'sale_id', 'product_id', 'customer_id', 'sale_date', 'quantity', 'unit_price',
    'store_id', 'notes'
] AS column_names FROM raw_sales
UNION ALL SELECT 'inventory', count(*), [
    'product_id', 'product_name', 'category', 'stock_qty', 'reorder_level',
    'unit_cost', 'last_updated', 'supplier'
] FROM raw_inventory
UNION ALL SELECT 'customers', count(*), [
    'customer_id', 'full_name', 'email', 'phone', 'city', 'signup_date', 'loyalty_tier'
] FROM raw_customers
