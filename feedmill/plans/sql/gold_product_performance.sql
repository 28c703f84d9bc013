-- Units, revenue, average price and margin of each product sold.
-- uses: valid_sales, silver_inventory
WITH totals AS (
    SELECT
        product_id,
        product_name,
        category,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        sum(line_revenue) AS total_revenue,
        CAST(sign(sum(unit_price)) * 0.01 * (
            (CAST(abs(sum(unit_price)) * 200 AS HUGEINT) + count(unit_price))
            // (2 * count(unit_price))
        ) AS DECIMAL(18, 2)) AS avg_selling_price,
        unit_cost
    FROM valid_sales
    LEFT JOIN silver_inventory USING (product_id)
    GROUP BY ALL
),
in_cents AS (
    SELECT
        *,
        CAST(CAST(avg_selling_price AS DECIMAL(38, 2)) * 100 AS HUGEINT) AS price,
        price - CAST(CAST(unit_cost AS DECIMAL(38, 2)) * 100 AS HUGEINT) AS profit
    FROM totals
)
SELECT
    * EXCLUDE (price, profit),
    sign(profit) * sign(price) * ((2000 * abs(profit) + abs(price)) // nullif(2 * abs(price), 0))
        / 10 AS gross_margin_pct
FROM in_cents
