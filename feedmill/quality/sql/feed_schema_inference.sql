-- The narrowest type that fits all values of each column of each landed file.
-- uses: landed_lines, landed_records
WITH header_cells AS (
    SELECT feed, file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
    FROM landed_lines
    WHERE line_no = 1
),
cells AS (
    SELECT feed, file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
    FROM landed_records
    WHERE _corrupt_record IS NULL
),
fits AS (
    SELECT
        *,
        regexp_full_match(cell, '[+-]?\d+') AS is_whole,
        is_whole AND TRY_CAST(cell AS INTEGER) IS NOT NULL AS is_int,
        is_whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_double,
        regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell NOT LIKE '0000%'
            AND try_strptime(cell, '%Y-%m-%d') IS NOT NULL AS is_date
    FROM cells
    WHERE cell IS NOT NULL
)
SELECT
    feed,
    file_name,
    CAST(place AS INTEGER) AS column_position,
    column_name,
    CASE
        WHEN bool_and(is_int) THEN 'int'
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_date) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM header_cells
LEFT JOIN fits USING (feed, file_name, place)
GROUP BY feed, file_name, place, column_name
