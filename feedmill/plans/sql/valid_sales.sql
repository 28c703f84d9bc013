-- The sales that have a buyer, a price and a date.
-- uses: silver_sales
SELECT * FROM silver_sales WHERE is_valid_record
