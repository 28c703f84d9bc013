-- Each store's daily revenue with its last two weeks and its month so far.
-- uses: valid_sales
WITH days AS (
    SELECT store_id, sale_date, coalesce(sum(line_revenue), 0) AS day_revenue
    FROM valid_sales
    GROUP BY ALL
),
sums AS (
    SELECT
        d.*,
        sum(if(d.sale_date - e.sale_date < 7, e.day_revenue, 0)) AS revenue_7d,
        sum(if(d.sale_date - e.sale_date BETWEEN 7 AND 13, e.day_revenue, 0)) AS revenue_prior_7d,
        sum(if(e.sale_date >= date_trunc('month', d.sale_date), e.day_revenue, 0)) AS month_to_date
    FROM days d
    JOIN days e
        ON e.store_id IS NOT DISTINCT FROM d.store_id AND d.sale_date - e.sale_date BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT
    *,
    100 * (revenue_7d - revenue_prior_7d)::DOUBLE / nullif(abs(revenue_prior_7d), 0)::DOUBLE
        AS week_change_pct
FROM sums
