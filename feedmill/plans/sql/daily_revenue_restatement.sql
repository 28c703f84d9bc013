-- Daily revenue after the delivered sales are merged in, and how each day moved.
-- uses: silver_sales_merge, gold_daily_revenue
WITH restated AS (
    SELECT
        sale_date,
        sum(line_revenue) AS total_revenue,
        count(sale_id) AS total_transactions,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        CAST(sign(sum(line_revenue)) * 0.01 * (
            (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
            // (2 * count(line_revenue))
        ) AS DECIMAL(38, 2)) AS avg_order_value
    FROM silver_sales_merge
    WHERE is_valid_record
    GROUP BY sale_date
)
SELECT
    restated.*,
    earlier.total_revenue AS previous_revenue,
    CASE
        WHEN earlier.sale_date IS NULL THEN 'new'
        WHEN restated IS DISTINCT FROM earlier THEN 'restated'
        ELSE 'unchanged'
    END AS day_status
FROM restated
LEFT JOIN gold_daily_revenue earlier ON earlier.sale_date = restated.sale_date
