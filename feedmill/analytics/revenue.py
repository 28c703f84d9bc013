"""Revenue trends and breakdowns by store and category."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.numbers import (
    AMOUNT_TYPE,
    null_as_zero,
    percent_change,
    safe_divide,
    rounded_ratio,
)
from feedmill.operators.joins import look_up
from feedmill.plans import gold
from feedmill.session import estimate_task_count
from feedmill.storage.scratch import materialize, materialize_compact

# Maps each cube dimension to the flag column that marks rows where it is rolled up.
CUBE_FLAGS = {
    "sale_month": "all_months",
    "category": "all_categories",
    "store_id": "all_stores",
}
CUBE_MEASURES = ("total_revenue", "total_units_sold", "total_transactions")

# Sort orders whose prefixes together cover every grouping set of the cube.
CUBE_SORT_ORDERS = (
    ("sale_month", "category", "store_id"),
    ("category", "store_id"),
    ("store_id", "sale_month"),
)

# Target rows per task. Kept low because a task buffers its buyers' cells once per sort order.
CELLS_PER_TASK = 250_000


def compute_day_over_day(daily_revenue: DataFrame) -> DataFrame:
    """Compare each trading day's revenue with the previous trading day's.

    The window is unpartitioned, which is safe because there is at most one row per calendar day.
    """
    date_window = Window.orderBy("sale_date")
    revenue = col("total_revenue")
    previous_revenue = lag("total_revenue").over(date_window)
    return daily_revenue.select(
        "sale_date",
        revenue,
        lag("sale_date").over(date_window).alias("previous_date"),
        previous_revenue.alias("previous_revenue"),
        (revenue - previous_revenue).alias("revenue_change"),
        percent_change(revenue, previous_revenue).alias("change_pct"),
    )


def compute_daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Compute ``day_revenue`` per store for each day with sales."""
    by_store_and_day = sales.groupBy("store_id", "sale_date")
    return by_store_and_day.agg(
        null_as_zero(F.sum("line_revenue")).alias("day_revenue")
    )


def compute_store_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per store with rolling 7-day, prior 7-day and month-to-date totals."""
    store_window = Window.partitionBy("store_id").orderBy(unix_date("sale_date"))
    month_window = Window.partitionBy(
        "store_id", truncate_to_month("sale_date")
    ).orderBy("sale_date")

    def sum_7d_revenue(days_ago: int) -> Column:
        return null_as_zero(
            F.sum("day_revenue").over(
                store_window.rangeBetween(-days_ago - 6, -days_ago)
            )
        )

    trend = compute_daily_store_revenue(sales).withColumns(
        {
            "revenue_7d": sum_7d_revenue(0),
            "revenue_prior_7d": sum_7d_revenue(7),
            "month_to_date": F.sum("day_revenue").over(month_window),
        }
    )
    week_change_pct = percent_change(col("revenue_7d"), col("revenue_prior_7d"))
    return trend.withColumn("week_change_pct", week_change_pct)


def summarize_store_visits(sales: DataFrame) -> DataFrame:
    """Compute the visit count, average visit value and repeat customer rate per store.

    A visit is all of a customer's lines in one store on one day, whereas a Gold order is one line.
    """
    customer_totals = sales.groupBy("store_id", "customer_id").agg(
        count_distinct("sale_date").alias("visits"),
        count("*").alias("lines"),
        F.sum("line_revenue").alias("revenue"),
    )
    visits = F.sum("visits")
    revenue = F.sum("revenue")
    return customer_totals.groupBy("store_id").agg(
        count("*").alias("customers"),
        visits.alias("visits"),
        revenue.alias("total_revenue"),
        rounded_ratio(revenue, visits, 2).cast(AMOUNT_TYPE).alias("avg_visit_value"),
        safe_divide(F.sum("lines"), visits).alias("lines_per_visit"),
        safe_divide(count_if(col("visits") > 1), count("*")).alias("returning_share"),
    )


def compute_monthly_bridge(
    sales: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Split each category's month-over-month revenue change into effects that sum to it exactly.

    For products sold in both months, ``volume_effect`` is the change in units at the prior month's
    average price, and ``price_effect`` is the remainder. ``range_effect`` is the change from
    products sold in only one of the two months, and ``returns_effect`` is the change in refunds.
    """
    quantity = col("quantity")
    revenue = col("line_revenue")
    metrics = struct(
        F.sum(when(quantity > 0, quantity)).alias("units"),
        null_as_zero(F.sum(when(quantity > 0, revenue))).alias("gross"),
        null_as_zero(F.sum(when(quantity < 0, revenue))).alias("refunds"),
    )
    monthly_totals = (
        sales.filter(col("sale_date") <= as_of)
        .groupBy("product_id", truncate_to_month("sale_date").alias("month"))
        .agg(metrics.alias("figures"))
    )
    # Emit each product-month twice: as the current period and as the next month's prior period.
    month_offset = col("ahead")
    month_pairs = (
        monthly_totals.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("product_id", add_months("month", month_offset).alias("sale_month"))
        .agg(
            F.max(when(month_offset == 0, col("figures"))).alias("now"),
            F.max(when(month_offset == 1, col("figures"))).alias("before"),
        )
        .filter(col("sale_month") <= as_of)
    )

    def compute_delta(metric: str) -> Column:
        return null_as_zero(f"now.{metric}") - null_as_zero(f"before.{metric}")

    def compute_net_revenue(period: str) -> Column:
        return col(f"{period}.gross") + col(f"{period}.refunds")

    units_delta = col("now.units") - col("before.units")
    volume_effect = rounded_ratio(
        units_delta * col("before.gross"), col("before.units"), 2
    )
    amounts = {
        "previous_revenue": compute_net_revenue("before"),
        "volume_effect": volume_effect,
        "price_effect": compute_delta("gross") - volume_effect,
        "range_effect": when(units_delta.isNull(), compute_delta("gross")),
        "returns_effect": compute_delta("refunds"),
        "total_revenue": compute_net_revenue("now"),
    }
    return (
        month_pairs.join(
            inventory.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("sale_month", "category")
        .agg(
            *(
                null_as_zero(F.sum(value)).cast(AMOUNT_TYPE).alias(name)
                for name, value in amounts.items()
            )
        )
    )


def cube(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cube revenue, units, transactions and exact distinct buyers by month, category and store.

    A distinct count over a cube shuffles every line eight times. To avoid that, one cell per buyer
    is flagged in each subtotal, making the buyer count additive like the other measures, and only
    the pre-aggregated cells are cubed. Rows per buyer are bounded by the number of cube cells.
    """
    categories = materialize(inventory.select("product_id", "category"))
    sales_with_month = sales.withColumn("sale_month", truncate_to_month("sale_date"))
    lines = look_up(sales_with_month, categories, ["product_id"])
    buyer_flags = _build_distinct_buyer_flags()
    measure_sums = [F.sum(name).alias(name) for name in CUBE_MEASURES]
    cells = (
        _aggregate_cells_by_buyer(lines)
        .withColumns(buyer_flags)
        .groupBy(*CUBE_FLAGS)
        .agg(*measure_sums, *(count_if(name).alias(name) for name in buyer_flags))
    )
    return cells.cube(*CUBE_FLAGS).agg(
        *((grouping(name) == 1).alias(flag) for name, flag in CUBE_FLAGS.items()),
        *measure_sums,
        array(*map(F.sum, buyer_flags))[grouping_id()].alias("unique_customers"),
    )


def _aggregate_cells_by_buyer(lines: DataFrame) -> DataFrame:
    """Aggregate per buyer and cell, then repartition by buyer, scaling partitions with the data."""
    cells = lines.groupBy("customer_id", *CUBE_FLAGS).agg(
        *gold.metric_aggregates(CUBE_MEASURES)
    )
    cells = materialize_compact(cells)
    return cells.repartition(estimate_task_count(cells, CELLS_PER_TASK), "customer_id")


def _build_distinct_buyer_flags() -> dict[str, Column]:
    """Flag each buyer's first cell in a subtotal, per grouping set in ``grouping_id`` order."""

    def get_flag_name(grouping_set: Sequence[str]) -> str:
        return "first_in_" + "".join(
            "0" if dimension in grouping_set else "1" for dimension in CUBE_FLAGS
        )

    flags = {}
    for sort_order in CUBE_SORT_ORDERS:
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_order)
        is_first = flags[get_flag_name(())] = row_number().over(customer_window) == 1
        for prefix_length, dimension in enumerate(sort_order, 1):
            is_first = is_first | ~lag(dimension).over(customer_window).eqNullSafe(
                col(dimension)
            )
            flags[get_flag_name(sort_order[:prefix_length])] = is_first
    return dict(sorted(flags.items()))
