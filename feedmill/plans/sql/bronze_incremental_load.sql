-- The run that loads each sales file, and its rows.
-- uses: landed_files
SELECT
    file_name,
    if(arrived_at < TIMESTAMP '2024-08-15', 1, 2) AS loaded_in_run,
    records AS row_count,
    corrupt_rows
FROM landed_files
WHERE feed = 'sales'
