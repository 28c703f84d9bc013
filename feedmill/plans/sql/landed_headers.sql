-- The header of each landed file, its names reduced to lower-case letters.
-- uses: landed_lines
SELECT
    feed,
    file_name,
    [lower(regexp_replace(name, '[^A-Za-z]', '', 'g')) FOR name IN fields] AS names
FROM landed_lines
WHERE line_no = 1
