-- Loaded and newly delivered stock reports, typed, each beside the row as it was sent.
-- uses: delivered_inventory
SELECT
    product_id,
    trim(product_name, ' ') AS product_name,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(category, ' ')), ' ')], ' '
    ) AS category,
    CASE WHEN regexp_full_match(stock_qty, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN TRY_CAST(stock_qty AS INTEGER) END AS stock_qty,
    CASE WHEN regexp_full_match(reorder_level, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN TRY_CAST(reorder_level AS INTEGER) END AS reorder_level,
    CASE WHEN regexp_full_match(
            unit_cost, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
        THEN TRY_CAST(unit_cost AS DECIMAL(18, 2)) END AS unit_cost,
    coalesce(nullif(trim(supplier, ' '), ''), 'Unknown') AS supplier,
    _ingested_at,
    CAST(CASE
        WHEN contains(last_updated, '0000') THEN NULL
        WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d')
            THEN try_strptime(last_updated, '%Y-%m-%d')
        WHEN regexp_full_match(last_updated, '\d\d/\d\d/\d{4}')
            THEN try_strptime(last_updated, '%m/%d/%Y')
        WHEN regexp_full_match(last_updated, '[A-Za-z]{3} \d\d? \d{4}')
            THEN try_strptime(last_updated, '%b %d %Y')
    END AS DATE) AS last_updated,
    is_delivery,
    sent
FROM (
    SELECT *, false AS is_delivery FROM raw_inventory
    UNION ALL BY NAME
    SELECT *, true AS is_delivery FROM delivered_inventory
) AS sent
