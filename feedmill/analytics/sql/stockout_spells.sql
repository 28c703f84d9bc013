-- The runs of reports of no stock, and the units sold meanwhile.
-- uses: stock_counts, valid_sales
WITH empty_days AS (
    SELECT
        *,
        (
            SELECT min(later.day)
            FROM stock_counts later
            WHERE later.product_id = c.product_id AND later.day > c.day AND later.stock <> 0
        ) AS back_on
    FROM stock_counts c
    WHERE stock = 0
),
spells AS (
    SELECT product_id, min(day) AS out_from, back_on, count(*) AS zero_reports
    FROM empty_days
    GROUP BY ALL
)
SELECT
    *,
    CAST(back_on - out_from AS INTEGER) AS days_out,
    (
        SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT)
        FROM valid_sales s
        WHERE s.product_id = spells.product_id
            AND sale_date >= out_from AND sale_date < coalesce(back_on, DATE 'infinity')
    ) AS units_sold_meanwhile
FROM spells
