-- Bronze rows and amounts per day, split into duplicate, invalid and valid.
-- uses: cleaned_sales
SELECT
    sale_date,
    count(*) AS bronze_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (copy_no = 1 AND NOT is_valid_record) AS invalid_rows,
    count(*) FILTER (copy_no = 1 AND is_valid_record) AS valid_rows,
    coalesce(sum(amount), 0) AS bronze_amount,
    coalesce(sum(amount) FILTER (copy_no > 1), 0) AS duplicate_amount,
    coalesce(sum(amount) FILTER (copy_no = 1 AND NOT is_valid_record), 0) AS invalid_amount,
    coalesce(sum(line_revenue) FILTER (copy_no = 1), 0) AS gold_revenue
FROM (SELECT *, quantity * CAST(unit_price AS DECIMAL(38, 2)) AS amount FROM cleaned_sales)
GROUP BY sale_date
