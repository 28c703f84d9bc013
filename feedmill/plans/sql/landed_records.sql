-- The landed lines that hold a record, each with its file's header.
-- uses: landed_lines, landed_headers
SELECT
    *,
    CAST(coalesce(len(names), 0) AS INTEGER) AS expected_fields,
    CAST(len(fields) AS INTEGER) AS found_fields,
    CASE WHEN expected_fields <> found_fields THEN line_text END AS _corrupt_record
FROM landed_lines
LEFT JOIN landed_headers USING (feed, file_name)
WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')
