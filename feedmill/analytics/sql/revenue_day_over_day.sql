-- Each trading day's revenue beside that of the one before.
-- uses: gold_daily_revenue
SELECT
    today.sale_date,
    today.total_revenue,
    earlier.sale_date AS previous_date,
    earlier.total_revenue AS previous_revenue,
    today.total_revenue - earlier.total_revenue AS revenue_change,
    100 * revenue_change::DOUBLE / nullif(abs(previous_revenue), 0)::DOUBLE AS change_pct
FROM gold_daily_revenue today
ASOF LEFT JOIN gold_daily_revenue earlier ON today.sale_date > earlier.sale_date
