-- The sale ids that several Silver sales carry.
-- uses: silver_sales
SELECT
    sale_id,
    count(*) AS versions,
    count(*) FILTER (is_valid_record) AS valid_versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [sale_date]) > 1 THEN 'sale_date' END,
        CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END
    ) AS differing_columns,
    sum(line_revenue) AS counted_revenue
FROM silver_sales
WHERE sale_id IS NOT NULL
GROUP BY sale_id
HAVING count(*) > 1
