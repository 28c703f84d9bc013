-- Each header that a vendor has sent records under, and the values in its unmatched fields.
-- uses: landed_lines, landed_records, feed_columns
WITH matched AS (
    SELECT
        *,
        [list_position(names, replace(c, '_', '')) FOR c IN column_names] AS places,
        [place FOR place IN places IF place IS NOT NULL] AS found,
        [column_names[i] FOR i IN range(1, len(places) + 1) IF places[i] IS NULL] AS missing,
        [i FOR i IN range(1, expected_fields + 1) IF NOT list_contains(found, i)] AS unmatched,
        min(landed_at) OVER (PARTITION BY feed, file_name) AS file_landed_at
    FROM landed_records
    JOIN feed_columns USING (feed)
    LEFT JOIN (
        SELECT feed, file_name, fields AS written FROM landed_lines WHERE line_no = 1
    ) USING (feed, file_name)
)
SELECT
    feed,
    split_part(file_name, '_', 1) AS vendor,
    array_to_string([coalesce(name, '') FOR name IN written], ',') AS header,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_select(written, unmatched), ','), '') AS unknown_fields,
    found <> list_sort(found) AS is_reordered,
    count(DISTINCT file_name) AS files,
    count(*) AS records,
    min(file_landed_at) AS first_landed,
    max(file_landed_at) AS last_landed,
    CAST(
        sum(if(_corrupt_record IS NULL, list_count(list_select(fields, unmatched)), 0)) AS BIGINT
    ) AS dropped_values
FROM matched
GROUP BY feed, vendor, written, missing, unmatched, found
