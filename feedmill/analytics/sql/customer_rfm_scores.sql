-- Recency, frequency and spend scores at the end of June 2024.
-- uses: valid_sales
WITH buyers AS (
    SELECT
        customer_id,
        CAST(DATE '2024-06-30' - max(sale_date) AS INTEGER) AS recency_days,
        count(DISTINCT sale_date) AS purchase_days,
        coalesce(sum(line_revenue), 0) AS total_spend,
        count(*) OVER () AS n
    FROM valid_sales
    WHERE sale_date <= '2024-06-30'
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // n AS INTEGER) AS m_score
FROM buyers
