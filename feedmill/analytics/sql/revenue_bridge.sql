-- Each category's change in revenue from the month before, split by cause.
-- uses: valid_sales, silver_inventory
WITH months AS (
    SELECT
        product_id,
        CAST(date_trunc('month', sale_date) AS DATE) AS month,
        sum(quantity) FILTER (quantity > 0) AS units,
        coalesce(sum(line_revenue) FILTER (quantity > 0), 0) AS gross,
        coalesce(sum(line_revenue) FILTER (quantity < 0), 0) AS refunds
    FROM valid_sales
    WHERE sale_date <= DATE '2024-06-30'
    GROUP BY ALL
),
pairs AS (
    SELECT
        coalesce(n.product_id, b.product_id) AS product_id,
        coalesce(n.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS sale_month,
        b.gross + b.refunds AS before,
        n.gross + n.refunds AS now,
        coalesce(n.gross, 0) - coalesce(b.gross, 0) AS gross_change,
        coalesce(n.refunds, 0) - coalesce(b.refunds, 0) AS refund_change,
        (n.units - b.units) * CAST(b.gross * 100 AS HUGEINT) AS cents,
        sign(cents) * 0.01 * ((2 * abs(cents) + b.units) // (2 * b.units)) AS volume
    FROM months n
    FULL JOIN months b
        ON n.product_id IS NOT DISTINCT FROM b.product_id AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT
    sale_month,
    category,
    coalesce(sum(before), 0) AS previous_revenue,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(gross_change - volume), 0) AS price_effect,
    coalesce(sum(gross_change) FILTER (volume IS NULL), 0) AS range_effect,
    sum(refund_change) AS returns_effect,
    coalesce(sum(now), 0) AS total_revenue
FROM pairs
LEFT JOIN silver_inventory USING (product_id)
WHERE sale_month <= DATE '2024-06-30'
GROUP BY ALL
