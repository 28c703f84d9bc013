-- Each store's trend and weekday pattern over its full daily series, carried four weeks on.
-- uses: valid_sales
WITH period_sales AS (
    SELECT store_id, sale_date AS day, sum(line_revenue) AS revenue
    FROM valid_sales
    WHERE sale_date BETWEEN '2023-01-01' AND '2024-06-30'
    GROUP BY ALL
),
calendar AS (
    SELECT store_id, unnest(range(547 + 28))::INTEGER AS day_no
    FROM (SELECT DISTINCT store_id FROM period_sales)
),
series AS (
    SELECT
        c.store_id,
        day_no,
        CASE WHEN day_no < 547 THEN coalesce(revenue, 0)::DOUBLE END AS y,
        avg(y) OVER weekday AS level,
        day_no - avg(day_no) FILTER (day_no < 547) OVER weekday AS x
    FROM calendar c
    LEFT JOIN period_sales s
        ON s.store_id IS NOT DISTINCT FROM c.store_id AND s.day = DATE '2023-01-01' + day_no
    WINDOW weekday AS (PARTITION BY c.store_id, day_no % 7)
),
fitted AS (SELECT *, regr_slope(y, x) OVER (PARTITION BY store_id) AS daily_trend FROM series)
SELECT
    store_id,
    DATE '2023-01-01' + day_no AS forecast_date,
    level + daily_trend * x AS forecast_revenue,
    daily_trend
FROM fitted
WHERE day_no >= 547
