-- The raw values that cleaning turns into null.
-- uses: typed_sales, typed_stock_reports, typed_customers
WITH cells (table_name, is_delivery, _ingested_at, column_name, raw_value, rejected) AS (
    SELECT
        'raw_sales', is_delivery, _ingested_at,
        unnest(['quantity', 'unit_price', 'sale_date']),
        unnest([sent.quantity, sent.unit_price, sent.sale_date]),
        unnest([quantity IS NULL, unit_price IS NULL, sale_date IS NULL])
    FROM typed_sales
    UNION ALL
    SELECT
        'raw_inventory', is_delivery, _ingested_at,
        unnest(['stock_qty', 'reorder_level', 'unit_cost', 'last_updated']),
        unnest([sent.stock_qty, sent.reorder_level, sent.unit_cost, sent.last_updated]),
        unnest([stock_qty IS NULL, reorder_level IS NULL, unit_cost IS NULL, last_updated IS NULL])
    FROM typed_stock_reports
    UNION ALL
    SELECT
        'raw_customers', is_delivery, _ingested_at,
        unnest(['email', 'phone', 'signup_date']),
        unnest([sent.email, sent.phone, sent.signup_date]),
        unnest([email IS NULL, phone IS NULL, signup_date IS NULL])
    FROM typed_customers
)
SELECT
    table_name,
    column_name,
    raw_value,
    count(*) AS row_count,
    min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen
FROM cells
WHERE rejected AND raw_value IS NOT NULL AND NOT is_delivery
GROUP BY ALL
