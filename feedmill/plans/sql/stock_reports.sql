-- Every loaded stock report, cleaned and flagged.
-- uses: typed_stock_reports
SELECT * EXCLUDE (is_delivery, sent), stock_qty <= reorder_level AS is_low_stock
FROM typed_stock_reports
WHERE NOT is_delivery
