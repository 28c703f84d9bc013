-- Monthly gross profit per product at the cost of the day of sale.
-- uses: valid_sales, stock_reports
WITH costs AS (
    SELECT product_id, last_updated, first(unit_cost ORDER BY _ingested_at DESC, unit_cost) AS cost
    FROM stock_reports
    WHERE unit_cost IS NOT NULL AND last_updated IS NOT NULL
    GROUP BY ALL
)
SELECT
    s.product_id,
    CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
    count(*) AS sale_rows,
    count(*) - count(cost) AS uncosted_rows,
    sum(line_revenue) FILTER (cost IS NOT NULL) AS costed_revenue,
    sum(quantity * CAST(cost AS DECIMAL(38, 2))) AS cost_of_goods,
    costed_revenue - cost_of_goods AS gross_profit
FROM valid_sales s
ASOF LEFT JOIN costs c ON s.product_id = c.product_id AND s.sale_date >= c.last_updated
WHERE quantity IS NOT NULL
GROUP BY s.product_id, sale_month
