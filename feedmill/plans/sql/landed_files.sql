-- Every landed file with its arrival, its records and its header.
-- uses: landed_lines, landed_records, landed_headers
SELECT
    feed,
    file_name,
    arrived_at,
    coalesce(records, 0) AS records,
    coalesce(corrupt_rows, 0) AS corrupt_rows,
    coalesce(names, []) AS names
FROM (SELECT feed, file_name, min(landed_at) AS arrived_at FROM landed_lines GROUP BY ALL)
LEFT JOIN (
    SELECT feed, file_name, count(*) AS records, count(_corrupt_record) AS corrupt_rows
    FROM landed_records
    GROUP BY ALL
) USING (feed, file_name)
LEFT JOIN landed_headers USING (feed, file_name)
