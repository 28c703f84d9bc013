-- Each Bronze column with its place, its type and the rows that fill it.
-- uses: feed_columns, landed_records
SELECT
    'raw_' || feed AS table_name,
    CAST(place AS INTEGER) AS column_position,
    column_name,
    if(column_name = '_ingested_at', 'timestamp_ntz', 'string') AS data_type,
    count(line_no) AS row_count,
    count(CASE
        WHEN column_name = '_corrupt_record' THEN _corrupt_record
        WHEN starts_with(column_name, '_') THEN file_name
        ELSE fields[list_position(names, replace(column_name, '_', ''))]
    END) AS filled_rows
FROM (
    SELECT feed, unnest(stored) AS column_name, generate_subscripts(stored, 1) AS place
    FROM (
        SELECT feed, column_names || ['_corrupt_record', '_ingested_at', '_source_file'] AS stored
        FROM feed_columns
    )
)
LEFT JOIN landed_records USING (feed)
GROUP BY feed, place, column_name
