-- Each day's sales and figures before and after vendor v01's files of early 2024 are left out.
-- uses: cleaned_sales, gold_daily_revenue
WITH copies AS (
    SELECT *, bool_or(
        starts_with(_source_file, 'v01_')
        AND _ingested_at >= '2024-01-01' AND _ingested_at < '2024-04-01'
    ) OVER (PARTITION BY _source_file) AS withdrawn
    FROM cleaned_sales
),
fates AS (
    SELECT
        sale_date,
        quantity,
        line_revenue,
        bool_or(copy_no = 1 AND NOT withdrawn) AS kept,
        bool_or(NOT withdrawn) AS remains,
        is_valid_record AND bool_or(NOT withdrawn) AS counted,
        bool_and(withdrawn OR sale_id IS NOT NULL) AS has_id
    FROM copies
    GROUP BY product_id, customer_id, sale_date, quantity, unit_price, line_revenue, is_valid_record
),
after AS (
    SELECT
        sale_date,
        sum(line_revenue) AS total_revenue,
        count(*) FILTER (has_id) AS total_transactions,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        CAST(sign(sum(line_revenue)) * 0.01 * (
            (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
            // (2 * count(line_revenue))
        ) AS DECIMAL(38, 2)) AS avg_order_value
    FROM fates
    WHERE counted
    GROUP BY sale_date
)
SELECT *
FROM (
    SELECT
        sale_date,
        count(*) FILTER (kept) AS kept_rows,
        count(*) FILTER (remains AND NOT kept) AS replaced_rows,
        count(*) FILTER (NOT remains) AS removed_rows
    FROM fates
    GROUP BY sale_date
)
LEFT JOIN (
    SELECT sale_date, total_revenue AS previous_revenue FROM gold_daily_revenue
) USING (sale_date)
LEFT JOIN after USING (sale_date)
