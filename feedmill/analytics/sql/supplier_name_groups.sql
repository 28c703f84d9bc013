-- The supplier spellings joined by chains of single edits, by brute force.
-- uses: stock_reports
WITH RECURSIVE spellings AS (
    SELECT supplier, lower(supplier) AS name, count(*) AS report_rows
    FROM stock_reports
    WHERE supplier <> 'Unknown'
    GROUP BY supplier
),
-- levenshtein counts bytes, of which a character has up to four.
close_pairs AS (
    SELECT a.supplier AS one, b.supplier AS other, a.name AS x, b.name AS y
    FROM spellings a
    JOIN spellings b ON levenshtein(a.name, b.name) <= 4
),
links AS (
    SELECT one, other
    FROM close_pairs
    WHERE list_bool_or([
        x[:i] = y[:i] AND (x[i + 2:] IN (y[i + 1:], y[i + 2:]) OR x[i + 1:] = y[i + 2:])
        FOR i IN range(length(x) + 1)
    ])
),
reach (supplier, reached) AS (
    SELECT supplier, supplier FROM spellings
    UNION
    SELECT supplier, other FROM reach JOIN links ON one = reached
)
SELECT
    own.supplier,
    own.report_rows,
    first(member.supplier ORDER BY member.report_rows DESC, member.supplier) AS standard_name,
    count(*) AS group_spellings
FROM reach
JOIN spellings own ON own.supplier = reach.supplier
JOIN spellings member ON member.supplier = reach.reached
GROUP BY own.supplier, own.report_rows
