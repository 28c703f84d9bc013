-- Three versions of Silver inventory, and how each product changed between them.
-- uses: stock_reports
WITH versions AS (
    SELECT version_no, product_id, stock_qty, unit_cost, last_updated
    FROM stock_reports
    JOIN (
        VALUES (0, TIMESTAMP '2024-01-01'), (1, TIMESTAMP '2024-04-01'), (2, TIMESTAMP 'infinity')
    ) AS cutoffs (version_no, cutoff) ON _ingested_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY version_no, product_id
        ORDER BY last_updated DESC, _ingested_at DESC,
            product_name, category, stock_qty, reorder_level, unit_cost, supplier
    ) = 1
)
SELECT
    n.*,
    CASE
        WHEN o.version_no IS NULL THEN 'added'
        WHEN (n.stock_qty, n.unit_cost, n.last_updated)
            IS DISTINCT FROM (o.stock_qty, o.unit_cost, o.last_updated) THEN 'changed'
        ELSE 'same'
    END AS change_type
FROM versions n
LEFT JOIN versions o
    ON o.version_no = n.version_no - 1 AND o.product_id IS NOT DISTINCT FROM n.product_id
