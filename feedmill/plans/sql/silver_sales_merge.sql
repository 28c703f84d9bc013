-- Silver sales over loaded and delivered rows, and where each survivor came from.
-- uses: flagged_sales
SELECT
    * EXCLUDE (is_delivery),
    CASE
        WHEN bool_and(is_delivery) OVER sale THEN 'inserted'
        WHEN is_delivery THEN 'replaced'
        ELSE 'kept'
    END AS merge_action
FROM flagged_sales
WINDOW sale AS (PARTITION BY product_id, customer_id, sale_date, quantity, unit_price)
QUALIFY row_number() OVER (
    sale ORDER BY sale_id NULLS FIRST, _ingested_at, _source_file, store_id NULLS FIRST, is_delivery
) = 1
