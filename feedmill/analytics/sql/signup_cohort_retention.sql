-- Active customers and revenue per signup month and months since.
-- uses: customer_dedup, valid_sales
WITH members AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_dedup
    WHERE signup_date IS NOT NULL
)
SELECT
    cohort_month,
    CAST(
        12 * (year(sale_date) - year(cohort_month)) + month(sale_date) - month(cohort_month)
        AS INTEGER
    ) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(line_revenue) AS revenue,
    active_customers / cohort_size AS retention
FROM members
JOIN valid_sales USING (customer_id)
WHERE sale_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
