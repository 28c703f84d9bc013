-- Each vendor's unusable sales rows in 24-hour windows, six hours apart.
-- uses: cleaned_sales
WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, _ingested_at)
            - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM cleaned_sales
)
SELECT
    split_part(_source_file, '_', 1) AS vendor,
    window_start,
    count(*) AS total_rows,
    count(*) - count(customer_id) AS missing_customer,
    count(*) - count(unit_price) AS missing_price,
    count(*) - count(sale_date) AS missing_date,
    count(*) FILTER (NOT is_valid_record) / count(*) AS invalid_share
FROM placed
GROUP BY vendor, window_start
