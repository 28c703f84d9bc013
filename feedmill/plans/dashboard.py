"""Analyst-facing dashboard SQL queries over the published Gold tables."""

from pyspark.sql import DataFrame

from feedmill.plans.gold import OUT_OF_STOCK, REORDER_NOW
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.scratch import scale_report_shuffle

REVENUE_AT_RISK_SQL = """
    WITH products AS (
        SELECT
            coalesce(sold.category, stocked.category) AS category,
            is_sold,
            reorder_urgency,
            reorder_urgency IN (:out_of_stock, :reorder_now) AS to_reorder,
            total_revenue
        FROM (SELECT *, true AS is_sold FROM IDENTIFIER(:gold || '.product_performance')) AS sold
        FULL JOIN IDENTIFIER(:gold || '.inventory_health') AS stocked USING (product_id)
    ),
    categories AS (
        SELECT
            category,
            count(is_sold) AS products_sold,
            count(reorder_urgency) AS products_stocked,
            count_if(to_reorder) AS products_to_reorder,
            coalesce(sum(total_revenue), 0) AS total_revenue,
            coalesce(sum(total_revenue) FILTER (WHERE to_reorder), 0) AS revenue_at_risk
        FROM products
        GROUP BY category
    )
    SELECT
        *,
        try_divide(
            double(total_revenue),
            (SELECT double(total_revenue) FROM IDENTIFIER(:gold || '.executive_kpis'))
        ) AS revenue_share
    FROM categories
"""


def revenue_at_risk(gold: Namespace) -> DataFrame:
    """Return product counts and revenue per category, overall and for products to reorder."""
    params = {
        "gold": f"`{gold.name}`",
        "out_of_stock": OUT_OF_STOCK,
        "reorder_now": REORDER_NOW,
    }
    join_inputs = map(gold.read, ("product_performance", "inventory_health"))
    return scale_report_shuffle(
        gold.spark.sql(REVENUE_AT_RISK_SQL, params), *join_inputs
    )
