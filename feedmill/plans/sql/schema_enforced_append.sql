-- Whether each landed file's header fits its feed, and the rows appended.
-- uses: landed_files, feed_columns
WITH checked AS (
    SELECT
        *,
        [c FOR c IN column_names IF NOT list_contains(names, replace(c, '_', ''))] AS missing,
        CAST(len(names) - len(column_names) + len(missing) AS INTEGER) AS unexpected_fields,
        len(missing) = 0 AND unexpected_fields = 0 AS accepted,
        if(accepted, records, 0) AS rows_appended
    FROM landed_files
    JOIN feed_columns USING (feed)
)
SELECT
    feed,
    file_name,
    accepted,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    unexpected_fields,
    rows_appended,
    CAST(loaded_rows + sum(rows_appended) OVER (PARTITION BY feed) AS BIGINT) AS table_rows
FROM checked
