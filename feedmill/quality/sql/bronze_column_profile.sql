-- Nulls, blanks, distinct values and lengths of every vendor column.
WITH column_values AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT coalesce(list(COLUMNS('^[a-z].*')), []) AS '\0' FROM raw_sales)
    UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_inventory' AS table_name, *
    FROM (SELECT coalesce(list(COLUMNS('^[a-z].*')), []) AS '\0' FROM raw_inventory)
    UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT coalesce(list(COLUMNS('^[a-z].*')), []) AS '\0' FROM raw_customers)
    UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    len(cells) AS total_rows,
    len([cell FOR cell IN cells IF cell IS NULL]) AS null_rows,
    len([cell FOR cell IN cells IF trim(cell, ' ') = '']) AS blank_rows,
    len(list_distinct(cells)) AS distinct_values,
    CAST(list_max([length(cell) FOR cell IN cells]) AS INTEGER) AS max_length
FROM column_values
