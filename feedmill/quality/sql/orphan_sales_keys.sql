-- The ids in valid sales that the other feeds lack.
-- uses: valid_sales
WITH used (key_type, key_value, line_revenue) AS (
    SELECT 'product', product_id, line_revenue FROM valid_sales
    UNION ALL SELECT 'customer', customer_id, line_revenue FROM valid_sales
),
known (key_type, key_value) AS (
    SELECT 'product', product_id FROM raw_inventory
    UNION SELECT 'customer', customer_id FROM raw_customers
),
orphans AS (
    SELECT key_type, key_value, count(*) AS sale_rows, sum(line_revenue) AS revenue
    FROM used
    ANTI JOIN known USING (key_type, key_value)
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT min(k.key_value)
        FROM known k
        WHERE k.key_type = o.key_type
            AND upper(regexp_replace(k.key_value, '[^A-Za-z0-9]', '', 'g'))
                = nullif(upper(regexp_replace(o.key_value, '[^A-Za-z0-9]', '', 'g')), '')
    ) AS likely_match
FROM orphans o
