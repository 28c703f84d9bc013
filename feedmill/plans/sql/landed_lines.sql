-- Every landed line of every feed, split into fields; an empty field is null.
SELECT
    *,
    [
        nullif(CASE WHEN field LIKE '"%'
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE field END, '')
        FOR field IN regexp_extract_all(
            ',' || if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
            ',("(?:[^"]|"")*[^,]*|[^,]*)',
            1
        )
    ] AS fields
FROM (
    SELECT 'sales' AS feed, * FROM landed_sales
    UNION ALL SELECT 'inventory', * FROM landed_inventory
    UNION ALL SELECT 'customers', * FROM landed_customers
)
