-- The products in stock without a purchase in the 90 days up to 30 June 2024.
-- uses: silver_inventory, valid_sales
WITH last_purchases AS (
    SELECT product_id, max(sale_date) AS last_sold
    FROM valid_sales
    WHERE quantity > 0 AND sale_date <= '2024-06-30'
    GROUP BY product_id
)
SELECT
    product_id,
    category,
    supplier,
    stock_qty,
    stock_qty * CAST(unit_cost AS DECIMAL(38, 2)) AS stock_value,
    last_sold,
    CAST(DATE '2024-06-30' - last_sold AS INTEGER) AS days_idle
FROM silver_inventory
LEFT JOIN last_purchases USING (product_id)
WHERE product_id IS NOT NULL AND stock_qty > 0 AND (last_sold IS NULL OR last_sold < '2024-04-02')
