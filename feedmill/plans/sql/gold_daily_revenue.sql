-- The figures of each day. Means are rounded in whole cents, so exactly.
-- uses: valid_sales
SELECT
    sale_date,
    sum(line_revenue) AS total_revenue,
    count(sale_id) AS total_transactions,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    CAST(sign(sum(line_revenue)) * 0.01 * (
        (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
        // (2 * count(line_revenue))
    ) AS DECIMAL(38, 2)) AS avg_order_value
FROM valid_sales
GROUP BY sale_date
