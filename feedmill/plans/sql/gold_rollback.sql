-- Daily revenue of the loaded sales, of the delivered ones alone, and restored.
-- uses: gold_daily_revenue, distinct_delivered_sales
SELECT 0 AS version_no, *, false AS is_current FROM gold_daily_revenue
UNION ALL
SELECT
    1,
    sale_date,
    sum(line_revenue) AS total_revenue,
    count(sale_id) AS total_transactions,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    CAST(sign(sum(line_revenue)) * 0.01 * (
        (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
        // (2 * count(line_revenue))
    ) AS DECIMAL(38, 2)) AS avg_order_value,
    false
FROM distinct_delivered_sales
WHERE is_valid_record
GROUP BY sale_date
UNION ALL
SELECT 2, *, true FROM gold_daily_revenue
