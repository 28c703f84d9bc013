-- One flagged row per sale among the newly delivered rows alone.
-- uses: flagged_sales
SELECT * EXCLUDE (is_delivery)
FROM flagged_sales
WHERE is_delivery
QUALIFY row_number() OVER (
    PARTITION BY product_id, customer_id, sale_date, quantity, unit_price
    ORDER BY sale_id NULLS FIRST, _ingested_at, _source_file, store_id NULLS FIRST
) = 1
