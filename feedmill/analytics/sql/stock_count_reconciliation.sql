-- Each stock count against the one before it and the units sold in between.
-- uses: stock_counts, valid_sales
WITH periods AS (
    SELECT
        later.product_id,
        earlier.day AS previous_count_on,
        later.day AS counted_on,
        earlier.stock AS previous_stock,
        (
            SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT)
            FROM valid_sales s
            WHERE s.product_id = later.product_id
                AND sale_date >= earlier.day AND sale_date < later.day
        ) AS units_sold,
        later.stock AS stock_qty
    FROM stock_counts later
    ASOF JOIN stock_counts earlier
        ON later.product_id = earlier.product_id AND later.day > earlier.day
)
SELECT
    *,
    greatest(units_sold + stock_qty - previous_stock, 0) AS implied_receipts,
    greatest(previous_stock - units_sold - stock_qty, 0) AS unexplained_loss
FROM periods
