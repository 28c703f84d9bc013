-- The stock that counts for each product and day.
-- uses: stock_reports
SELECT
    product_id,
    last_updated AS day,
    first(stock_qty ORDER BY _ingested_at DESC, stock_qty) AS stock
FROM stock_reports
WHERE product_id IS NOT NULL AND last_updated IS NOT NULL AND stock_qty IS NOT NULL
GROUP BY ALL
