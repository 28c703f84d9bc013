-- The valid sales priced over three times, or under a third of, the median.
-- uses: valid_sales
WITH medians AS (
    SELECT product_id, median(CAST(unit_price AS DECIMAL(30, 3))) AS middle
    FROM valid_sales
    GROUP BY product_id
)
SELECT
    sale_id, product_id, customer_id, sale_date, quantity, unit_price,
    CAST(middle AS DOUBLE) AS median_price,
    if(unit_price > middle, 'high', 'low') AS direction
FROM valid_sales
JOIN medians USING (product_id)
WHERE middle > 0 AND (unit_price > 3 * middle OR 3 * CAST(unit_price AS DECIMAL(30, 3)) < middle)
