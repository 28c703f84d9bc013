-- The records whose field count differs from their header's.
-- uses: landed_records
SELECT feed, file_name, line_no, line_text, expected_fields, found_fields
FROM landed_records
WHERE expected_fields <> found_fields
