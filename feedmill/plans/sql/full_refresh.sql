-- The executive summary of the landed files, and the rows of each layer.
-- uses: distinct_delivered_sales, refreshed_tables
SELECT
    sum(line_revenue) AS total_revenue,
    count(sale_id) AS total_transactions,
    CAST(sign(sum(line_revenue)) * 0.01 * (
        (CAST(abs(sum(line_revenue)) * 200 AS HUGEINT) + count(line_revenue))
        // (2 * count(line_revenue))
    ) AS DECIMAL(38, 2)) AS avg_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products_sold,
    min(sale_date) AS period_start,
    max(sale_date) AS period_end,
    (SELECT sum(row_count)::BIGINT FROM refreshed_tables WHERE layer = 'bronze') AS bronze_rows,
    (SELECT sum(row_count)::BIGINT FROM refreshed_tables WHERE layer = 'silver') AS silver_rows,
    (SELECT sum(row_count)::BIGINT FROM refreshed_tables WHERE layer = 'gold') AS gold_rows
FROM distinct_delivered_sales
WHERE is_valid_record
