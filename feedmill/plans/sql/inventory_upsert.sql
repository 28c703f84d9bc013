-- Silver inventory over loaded and delivered reports, and what the delivery did.
-- uses: typed_stock_reports
SELECT
    * EXCLUDE (is_delivery, sent),
    stock_qty <= reorder_level AS is_low_stock,
    CASE
        WHEN bool_and(is_delivery) OVER product THEN 'inserted'
        WHEN NOT bool_or(is_delivery) OVER product THEN 'untouched'
        WHEN is_delivery THEN 'updated'
        ELSE 'stale'
    END AS merge_action
FROM typed_stock_reports
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (
    product ORDER BY last_updated DESC, _ingested_at DESC,
        product_name, category, stock_qty, reorder_level, unit_cost, supplier, is_delivery
) = 1
