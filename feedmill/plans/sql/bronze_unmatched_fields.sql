-- The landed values that fill no vendor column.
-- uses: feed_columns, landed_lines, landed_records
SELECT
    feed,
    file_name,
    line_no,
    CAST(place AS INTEGER) AS field_position,
    written[place] AS field_name,
    field_value,
    CASE
        WHEN place > expected_fields THEN 'beyond_header'
        WHEN list_contains(declared, names[place]) THEN 'repeated_column'
        ELSE 'undeclared_column'
    END AS reason,
    expected_fields <> found_fields AS is_corrupt
FROM (
    SELECT *, unnest(fields) AS field_value, generate_subscripts(fields, 1) AS place
    FROM landed_records
)
JOIN (
    SELECT feed, [replace(name, '_', '') FOR name IN column_names] AS declared FROM feed_columns
) USING (feed)
LEFT JOIN (
    SELECT feed, file_name, fields AS written FROM landed_lines WHERE line_no = 1
) USING (feed, file_name)
WHERE field_value IS NOT NULL
    AND (reason <> 'repeated_column' OR list_position(names, names[place]) < place)
