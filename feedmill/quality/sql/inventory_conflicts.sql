-- The products and days whose stock reports disagree.
-- uses: stock_reports
SELECT
    product_id,
    last_updated,
    count(*) AS reports,
    min(stock_qty) AS min_stock_qty,
    max(stock_qty) AS max_stock_qty,
    min(unit_cost) AS min_unit_cost,
    max(unit_cost) AS max_unit_cost
FROM stock_reports
WHERE product_id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY product_id, last_updated
HAVING count(DISTINCT stock_qty) > 1 OR count(DISTINCT unit_cost) > 1
