-- The products to reorder at the end of June 2024.
-- uses: gold_inventory_health, silver_inventory, valid_sales
WITH listed AS (
    SELECT
        h.*,
        (
            SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT)
            FROM valid_sales s
            WHERE s.product_id = h.product_id AND sale_date BETWEEN '2024-06-03' AND '2024-06-30'
        ) AS units_28d,
        if(h.reorder_level < h.stock_qty, 0, h.reorder_level::BIGINT - h.stock_qty)
            AS shortfall_units,
        shortfall_units * CAST(unit_cost AS DECIMAL(38, 2)) AS shortfall_cost
    FROM gold_inventory_health h
    JOIN silver_inventory i ON i.product_id = h.product_id
    WHERE reorder_urgency IN ('OUT OF STOCK', 'REORDER NOW')
)
SELECT
    supplier,
    product_id,
    reorder_urgency,
    stock_qty,
    units_28d,
    CASE WHEN units_28d > 0 THEN 28 * greatest(stock_qty, 0)::DOUBLE / units_28d END
        AS days_of_cover,
    shortfall_units,
    shortfall_cost,
    sum(shortfall_cost) OVER (PARTITION BY supplier) AS supplier_shortfall_cost
FROM listed
