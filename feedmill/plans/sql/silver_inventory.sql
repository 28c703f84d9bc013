-- The current stock report of each product.
-- uses: stock_reports
SELECT *
FROM stock_reports
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY last_updated DESC, _ingested_at DESC,
        product_name, category, stock_qty, reorder_level, unit_cost, supplier
) = 1
