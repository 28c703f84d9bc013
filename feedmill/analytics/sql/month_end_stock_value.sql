-- Products, units and value in stock per category at the end of each month.
-- uses: stock_reports
WITH dated AS (
    SELECT * FROM stock_reports WHERE product_id IS NOT NULL AND last_updated <= DATE '2024-06-30'
),
months AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('month', min(last_updated)), DATE '2024-06-30', INTERVAL 1 MONTH
    )) AS DATE) AS stock_month
    FROM dated
),
standing AS (
    SELECT stock_month, category, greatest(stock_qty, 0) AS units, unit_cost
    FROM months
    JOIN dated ON last_updated <= last_day(stock_month)
    QUALIFY row_number() OVER (
        PARTITION BY stock_month, product_id
        ORDER BY last_updated DESC, _ingested_at DESC,
            product_name, category, stock_qty, reorder_level, unit_cost, supplier
    ) = 1
)
SELECT
    stock_month,
    category,
    count(*) AS products,
    CAST(sum(units) AS BIGINT) AS stock_units,
    coalesce(sum(units * CAST(unit_cost AS DECIMAL(38, 2))), 0) AS stock_value
FROM standing
GROUP BY ALL
