-- Turnover and reorder urgency of each product in inventory.
-- uses: valid_sales, silver_inventory
WITH stocked AS (
    SELECT
        *,
        (SELECT coalesce(sum(quantity), 0) FROM valid_sales s WHERE s.product_id = i.product_id)
            AS units,
        if(stock_qty >= 1, CAST(stock_qty AS HUGEINT), 1) AS divisor
    FROM silver_inventory i
)
SELECT
    product_id,
    product_name,
    category,
    supplier,
    stock_qty,
    reorder_level,
    CAST(units AS BIGINT) AS units_sold_period,
    sign(units) * ((200 * abs(units) + divisor) // (2 * divisor)) / 100 AS inventory_turnover_ratio,
    CASE
        WHEN stock_qty = 0 THEN 'OUT OF STOCK'
        WHEN is_low_stock THEN 'REORDER NOW'
        WHEN stock_qty <= 1.5 * reorder_level THEN 'WATCH'
        ELSE 'OK'
    END AS reorder_urgency,
    is_low_stock
FROM stocked
