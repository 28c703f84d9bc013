-- The rhythm of each vendor's deliveries, per feed.
WITH days AS (
    SELECT DISTINCT feed, split_part(_source_file, '_', 1) AS vendor, _ingested_at::DATE AS day
    FROM (
        SELECT 'sales' AS feed, _source_file, _ingested_at FROM raw_sales
        UNION ALL SELECT 'inventory', _source_file, _ingested_at FROM raw_inventory
        UNION ALL SELECT 'customers', _source_file, _ingested_at FROM raw_customers
    )
),
gaps AS (
    SELECT
        *,
        day - lag(day) OVER (PARTITION BY feed, vendor ORDER BY day) AS gap,
        max(day) OVER (PARTITION BY feed) AS latest
    FROM days
)
SELECT
    feed,
    vendor,
    count(*) AS load_days,
    max(day) AS last_load,
    median(gap) AS usual_gap_days,
    CAST(max(gap) AS INTEGER) AS longest_gap_days,
    CAST(max(latest) - last_load AS INTEGER) AS silent_days,
    silent_days > 3 * usual_gap_days AS is_overdue
FROM gaps
GROUP BY feed, vendor
