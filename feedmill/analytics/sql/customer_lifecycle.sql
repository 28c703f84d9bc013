-- Each month's new, retained, won-back and lapsed buyers.
-- uses: valid_sales
WITH months AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH AS DATE) AS next_month,
        sum(line_revenue) AS revenue
    FROM valid_sales
    WHERE sale_date <= DATE '2024-06-30'
    GROUP BY ALL
),
stages AS (
    SELECT
        sale_month,
        CASE
            WHEN sale_month = min(sale_month) OVER (PARTITION BY customer_id) THEN 'new'
            WHEN sale_month IN (SELECT next_month FROM months WHERE customer_id = m.customer_id)
                THEN 'retained'
            ELSE 'won back'
        END AS stage,
        revenue
    FROM months m
    UNION ALL
    SELECT next_month, 'lapsed', revenue
    FROM months m
    WHERE next_month <= DATE '2024-06-30'
        AND next_month NOT IN (SELECT sale_month FROM months WHERE customer_id = m.customer_id)
)
SELECT sale_month, stage, count(*) AS customers, sum(revenue) AS revenue FROM stages GROUP BY ALL
