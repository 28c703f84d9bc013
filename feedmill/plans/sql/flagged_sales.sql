-- Loaded and newly delivered sales rows with their flags and revenue.
-- uses: typed_sales
SELECT
    * EXCLUDE (sent),
    customer_id IS NULL AS has_null_customer,
    unit_price IS NULL AS has_null_price,
    customer_id IS NOT NULL AND unit_price IS NOT NULL AND sale_date IS NOT NULL AS is_valid_record,
    CASE WHEN is_valid_record THEN quantity * CAST(unit_price AS DECIMAL(38, 2)) END AS line_revenue
FROM typed_sales
