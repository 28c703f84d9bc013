-- The products whose current report calls for a reorder.
-- uses: silver_inventory
SELECT
    product_id, supplier, stock_qty, reorder_level, last_updated,
    if(stock_qty = 0, 'OUT OF STOCK', 'REORDER NOW') AS reorder_urgency
FROM silver_inventory
WHERE stock_qty = 0 OR is_low_stock
