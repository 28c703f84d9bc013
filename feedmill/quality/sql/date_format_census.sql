-- How many dates of each vendor and feed fit each format.
WITH texts (feed, _source_file, date_text) AS (
    SELECT 'sales', _source_file, sale_date FROM raw_sales
    UNION ALL SELECT 'inventory', _source_file, last_updated FROM raw_inventory
    UNION ALL SELECT 'customers', _source_file, signup_date FROM raw_customers
),
readings AS (
    SELECT
        *,
        try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%b %d %Y', '%Y/%m/%d'])::DATE AS day,
        CASE
            WHEN date_text IS NULL THEN 'missing'
            WHEN day IS NULL OR contains(date_text, '0000') THEN 'unparsed'
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN 'yyyy-MM-dd'
            WHEN feed = 'customers' THEN 'unparsed'
            WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') THEN 'MM/dd/yyyy'
            WHEN feed = 'inventory' THEN
                if(regexp_full_match(date_text, '\pL{3} \d\d? \d{4}'), 'MMM d yyyy', 'unparsed')
            WHEN regexp_full_match(date_text, '\pL{3} \d\d \d{4}') THEN 'MMM dd yyyy'
            WHEN regexp_full_match(date_text, '\d{4}/\d\d/\d\d') THEN 'yyyy/MM/dd'
            ELSE 'unparsed'
        END AS date_pattern
    FROM texts
)
SELECT
    feed,
    split_part(_source_file, '_', 1) AS vendor,
    date_pattern,
    count(*) AS row_count,
    min(day) FILTER (date_pattern <> 'unparsed') AS first_date,
    max(day) FILTER (date_pattern <> 'unparsed') AS last_date
FROM readings
GROUP BY ALL
