-- Duplicate, invalid, valid and late sales rows per vendor and month.
-- uses: cleaned_sales
SELECT
    split_part(_source_file, '_', 1) AS vendor,
    CAST(date_trunc('month', _ingested_at) AS DATE) AS load_month,
    count(DISTINCT _source_file) AS files,
    count(*) AS total_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (copy_no = 1 AND NOT is_valid_record) AS invalid_rows,
    count(*) FILTER (copy_no = 1 AND is_valid_record) AS valid_rows,
    count(*) FILTER (CAST(_ingested_at AS DATE) - sale_date > 1) AS late_rows,
    count(*) FILTER (copy_no = 1 AND is_valid_record) / count(*) AS valid_share
FROM cleaned_sales
GROUP BY vendor, load_month
