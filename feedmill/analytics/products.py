"""Product revenue, margin and returns analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    when,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.numbers import AMOUNT_TYPE, null_as_zero, safe_divide
from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.operators.ranking import Ranking, count_preceding_rows, add_running_totals
from feedmill.operators.timelines import join_as_of
from feedmill.plans.silver import daily_reports
from feedmill.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the revenue share (%) ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def rank_by_revenue(product_performance: DataFrame) -> DataFrame:
    """Rank products by revenue within their category and overall, and add their category share.

    Ties share a rank, null revenue ranks last, and products with a null category form one group.
    """
    revenue = col("total_revenue")
    products = materialize(
        product_performance.select("product_id", "product_name", "category", revenue)
    )
    rankings = {
        "category_rank": Ranking(-revenue, group=col("category")),
        "overall_rank": Ranking(-revenue),
    }
    category_totals = products.groupBy("category").agg(
        F.sum(revenue).alias("category_revenue")
    )
    return join_nulls_equal(
        count_preceding_rows(products, rankings), category_totals, ["category"]
    ).select(
        *products.columns,
        *((col(name) + 1).alias(name) for name in rankings),
        safe_divide(revenue, col("category_revenue")).alias("category_share"),
    )


def assign_abc_classes(product_totals: DataFrame) -> DataFrame:
    """Assign ABC classes to products with positive revenue by cumulative share, highest first."""
    revenue = col("total_revenue")
    eligible_products = (
        product_totals.dropna(subset="product_id")
        .filter(revenue > 0)
        .select("product_id", revenue)
    )
    running_totals = add_running_totals(
        eligible_products,
        order=[revenue.desc(), asc("product_id")],
        amounts={"revenue_position": lit(1), "cumulative": revenue},
    )
    cumulative_revenue = col("cumulative")
    grand_total = col("cumulative_overall")
    class_exprs = (
        when((cumulative_revenue - revenue) * 100 < grand_total * threshold, abc_class)
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return running_totals.select(
        *eligible_products.columns,
        "revenue_position",
        safe_divide(cumulative_revenue, grand_total).alias("cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )


def compute_margin_at_sale_time(
    sales: DataFrame, stock_reports: DataFrame
) -> DataFrame:
    """Compute monthly gross profit per product using the latest unit cost as of each sale date."""
    costs = daily_reports(stock_reports, "unit_cost").withColumnRenamed(
        "last_updated", "sale_date"
    )
    daily_sales = (
        sales.dropna(subset="quantity")
        .groupBy("product_id", "sale_date")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_revenue").alias("revenue"),
        )
    )
    unit_cost = col("unit_cost")
    costed_revenue = F.sum(when(unit_cost.isNotNull(), col("revenue")))
    cost_of_goods = F.sum(col("units") * unit_cost).cast(AMOUNT_TYPE)
    return (
        join_as_of(daily_sales, costs, ["product_id"], "sale_date")
        .groupBy("product_id", truncate_to_month("sale_date").alias("sale_month"))
        .agg(
            F.sum("lines").alias("sale_rows"),
            F.sum(when(unit_cost.isNull(), col("lines")).otherwise(0)).alias(
                "uncosted_rows"
            ),
            costed_revenue.alias("costed_revenue"),
            cost_of_goods.alias("cost_of_goods"),
            (costed_revenue - cost_of_goods).alias("gross_profit"),
        )
    )


def summarize_returns(sales: DataFrame) -> DataFrame:
    """Summarize return volume, days to return and unmatched units for each returned product.

    Each return is matched to the customer's latest purchase of the product on or before that day.
    Unmatched units are reported as ``untraced_units`` and may indicate an incorrect ID or fraud.
    """
    quantity = col("quantity")
    join_keys = ["product_id", "customer_id"]
    daily_totals = (
        sales.dropna(subset="product_id")
        .groupBy(*join_keys, "sale_date")
        .agg(
            F.sum(when(quantity > 0, quantity)).alias("bought"),
            (-F.sum(when(quantity < 0, quantity))).alias("returned"),
            (-F.sum(when(quantity < 0, col("line_revenue")))).alias("refund"),
        )
    )
    daily_totals = materialize(daily_totals)
    returns = daily_totals.dropna(subset="returned").drop("bought")
    purchases = daily_totals.dropna(subset="bought").select(
        *join_keys, "sale_date", "bought"
    )
    purchase_dates = purchases.join(returns, join_keys, "semi").select(
        *join_keys, "sale_date", col("sale_date").alias("bought_on")
    )
    enriched_returns = join_as_of(returns, purchase_dates, join_keys, "sale_date")
    returned_units = col("returned")
    is_matched = isnotnull("bought_on")
    unit_weighted_days = F.sum(returned_units * datediff("sale_date", "bought_on"))
    return (
        union_by_name([enriched_returns, purchases])
        .groupBy("product_id")
        .agg(
            null_as_zero(F.sum("bought")).alias("units_bought"),
            F.sum(returned_units).alias("units_returned"),
            F.sum("refund").alias("refunded"),
            safe_divide(F.sum(returned_units), F.sum("bought")).alias("return_rate"),
            null_as_zero(F.sum(when(~is_matched, returned_units))).alias(
                "untraced_units"
            ),
            safe_divide(
                unit_weighted_days, F.sum(when(is_matched, returned_units))
            ).alias("mean_days_to_return"),
        )
        .dropna(subset="units_returned")
    )
