-- Every loaded sales row with its place among the copies of its sale.
-- uses: flagged_sales
SELECT
    * EXCLUDE (is_delivery),
    row_number() OVER copies AS copy_no,
    first_value(sale_id) OVER copies AS kept_sale_id
FROM flagged_sales
WHERE NOT is_delivery
WINDOW copies AS (
    PARTITION BY product_id, customer_id, sale_date, quantity, unit_price
    ORDER BY sale_id NULLS FIRST, _ingested_at, _source_file, store_id NULLS FIRST
)
