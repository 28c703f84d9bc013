-- What became of every Bronze sales row.
-- uses: cleaned_sales
SELECT
    sale_id,
    _source_file,
    if(copy_no > 1, 'duplicate', if(is_valid_record, 'included', 'invalid')) AS outcome,
    kept_sale_id,
    customer_id IS NULL AS missing_customer,
    unit_price IS NULL AS missing_price,
    sale_date IS NULL AS missing_date
FROM cleaned_sales
