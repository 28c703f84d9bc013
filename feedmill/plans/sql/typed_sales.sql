-- Loaded and newly delivered sales rows, typed, each beside the row as it was sent.
-- uses: delivered_sales
SELECT
    sale_id,
    upper(trim(product_id, ' ')) AS product_id,
    customer_id,
    CASE WHEN regexp_full_match(quantity, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(
            unit_price, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
        THEN TRY_CAST(unit_price AS DECIMAL(18, 2)) END AS unit_price,
    store_id,
    _ingested_at,
    _source_file,
    CAST(CASE
        WHEN contains(sale_date, '0000') THEN NULL
        WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(sale_date, '%Y-%m-%d')
        WHEN regexp_full_match(sale_date, '\d\d/\d\d/\d{4}')
            THEN try_strptime(sale_date, '%m/%d/%Y')
        WHEN regexp_full_match(sale_date, '[A-Za-z]{3} \d\d \d{4}')
            THEN try_strptime(sale_date, '%b %d %Y')
        WHEN regexp_full_match(sale_date, '\d{4}/\d\d/\d\d')
            THEN try_strptime(sale_date, '%Y/%m/%d')
    END AS DATE) AS sale_date,
    is_delivery,
    sent
FROM (
    SELECT *, false AS is_delivery FROM raw_sales
    UNION ALL BY NAME
    SELECT *, true AS is_delivery FROM delivered_sales
) AS sent
