-- Each sale once. A stream may take sale_id and store_id from another of its copies.
-- uses: silver_sales
SELECT
    sale_id, product_id, customer_id, sale_date, quantity, unit_price, store_id, is_valid_record,
    line_revenue
FROM silver_sales
