-- Products classed by their cumulative share of revenue.
-- uses: valid_sales
WITH accumulated AS (
    SELECT
        product_id,
        sum(line_revenue) AS total_revenue,
        row_number() OVER best_first AS revenue_position,
        sum(sum(line_revenue)) OVER best_first AS reached,
        sum(sum(line_revenue)) OVER () AS overall
    FROM valid_sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(line_revenue) > 0
    WINDOW best_first AS (ORDER BY sum(line_revenue) DESC, product_id)
)
SELECT
    * EXCLUDE (reached, overall),
    reached::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN reached - total_revenue < 0.8 * overall THEN 'A'
        WHEN reached - total_revenue < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM accumulated
