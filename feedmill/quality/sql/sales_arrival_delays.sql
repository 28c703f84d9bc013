-- Valid sales by the days until their first copy was loaded.
-- uses: cleaned_sales
WITH sales AS (
    SELECT
        CAST(greatest(CAST(min(_ingested_at) AS DATE) - sale_date, 0) AS INTEGER) AS delay_days,
        line_revenue
    FROM cleaned_sales
    WHERE is_valid_record
    GROUP BY product_id, customer_id, sale_date, quantity, unit_price, line_revenue
)
SELECT
    delay_days,
    count(*) AS sale_rows,
    coalesce(sum(line_revenue), 0) AS revenue,
    sum(sale_rows) OVER (ORDER BY delay_days) / sum(sale_rows) OVER () AS rows_arrived_share,
    sum(revenue) OVER (ORDER BY delay_days) / nullif(sum(revenue) OVER (), 0)
        AS revenue_arrived_share
FROM sales
GROUP BY delay_days
