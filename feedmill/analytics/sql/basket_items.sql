-- The distinct products of each customer's visit to a store on a day.
-- uses: valid_sales
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
FROM valid_sales
WHERE quantity > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL
