-- The reorder level that 91 days of demand call for, with a lead time of 14 days and 95% service.
-- uses: valid_sales, silver_inventory
WITH days AS (
    SELECT product_id, sale_date, sum(quantity) AS units
    FROM valid_sales
    WHERE quantity > 0
    GROUP BY ALL
),
calendar AS (
    SELECT *, DATE '2024-06-30' - CAST(unnest(range(91)) AS INTEGER) AS sale_date
    FROM silver_inventory
    WHERE product_id IS NOT NULL
)
SELECT
    product_id,
    supplier,
    reorder_level,
    avg(coalesce(units, 0)) AS daily_demand,
    CAST(1.6448536269514715 AS DOUBLE) * sqrt(14 * var_pop(coalesce(units, 0))) AS safety_stock,
    CAST(ceil(14 * daily_demand + safety_stock) AS BIGINT) AS suggested_level,
    CASE
        WHEN reorder_level IS NULL THEN 'not set'
        WHEN reorder_level < suggested_level THEN 'too low'
        WHEN reorder_level > 2 * suggested_level THEN 'too high'
        ELSE 'fitting'
    END AS verdict
FROM calendar
LEFT JOIN days USING (product_id, sale_date)
GROUP BY product_id, supplier, reorder_level
