-- One flagged row per sale.
-- uses: cleaned_sales
SELECT * EXCLUDE (copy_no, kept_sale_id) FROM cleaned_sales WHERE copy_no = 1
