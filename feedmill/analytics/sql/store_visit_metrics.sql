-- Visits, their value and returning customers per store.
-- uses: valid_sales
WITH visits AS (
    SELECT
        store_id,
        customer_id,
        count(*) AS lines,
        sum(line_revenue) AS revenue,
        count(*) OVER (PARTITION BY store_id, customer_id) > 1 AS comes_again
    FROM valid_sales
    GROUP BY store_id, customer_id, sale_date
)
SELECT
    store_id,
    count(DISTINCT customer_id) AS customers,
    count(*) AS visits,
    sum(revenue) AS total_revenue,
    CAST(sign(sum(revenue)) * 0.01 * (
        (CAST(abs(sum(revenue)) * 200 AS HUGEINT) + count(*)) // (2 * count(*))
    ) AS DECIMAL(38, 2)) AS avg_visit_value,
    sum(lines) / count(*) AS lines_per_visit,
    count(DISTINCT customer_id) FILTER (comes_again) / count(DISTINCT customer_id)
        AS returning_share
FROM visits
GROUP BY store_id
