"""Inventory analytics: reordering, dead stock, stockouts, reconciliation and valuation."""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    make_ym_interval,
    sequence,
    sqrt,
    struct,
    when,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.numbers import AMOUNT_TYPE, null_as_zero, safe_divide
from feedmill.operators.joins import look_up, union_by_name
from feedmill.operators.survivors import keep_first_per_key
from feedmill.plans import gold
from feedmill.plans.silver import daily_reports, filter_purchases, report_dedup_order

# A reorder level above this multiple of the suggested level ties up capital unnecessarily.
OVERSTOCK_FACTOR = 2


def build_reorder_list(
    sales: DataFrame, inventory: DataFrame, as_of: date, demand_days: int = 28
) -> DataFrame:
    """Return products to reorder, with days of cover and the shortfall cost per supplier."""
    recent_sales = sales.filter(
        col("sale_date").between(as_of - timedelta(demand_days - 1), as_of)
    )
    demand = recent_sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    stock = col("stock_qty").cast("bigint")
    units = null_as_zero("units")
    reorder_gap = col("reorder_level") - stock
    shortfall = when(reorder_gap < 0, 0).otherwise(reorder_gap)
    reorder_items = (
        inventory.dropna(subset="product_id")
        .withColumn("reorder_urgency", gold.reorder_urgency())
        .filter(gold.needs_reorder(col("reorder_urgency")))
        .withColumn("shortfall_cost", (shortfall * col("unit_cost")).cast(AMOUNT_TYPE))
    )
    supplier_costs = reorder_items.groupBy("supplier").agg(
        F.sum("shortfall_cost").alias("supplier_shortfall_cost")
    )
    days_of_cover = when(
        units > 0, safe_divide(demand_days * greatest(stock, lit(0)), units)
    )
    products = reorder_items.join(demand, "product_id", "left").select(
        "supplier",
        "product_id",
        "reorder_urgency",
        "stock_qty",
        units.alias(f"units_{demand_days}d"),
        days_of_cover.alias("days_of_cover"),
        shortfall.alias("shortfall_units"),
        "shortfall_cost",
    )
    return look_up(products, supplier_costs, ["supplier"])


def review_reorder_levels(
    sales: DataFrame,
    inventory: DataFrame,
    as_of: date,
    demand_days: int = 91,
    lead_days: int = 14,
    service_level: float = 0.95,
) -> DataFrame:
    """Compare each product's reorder level with a suggested level based on recent demand.

    The suggested level is mean lead-time demand plus safety stock, and covers ``lead_days`` with
    probability ``service_level``. Days without purchases count as zero demand.
    """
    is_recent = col("sale_date").between(as_of - timedelta(demand_days - 1), as_of)
    demand = (
        _aggregate_daily_units(filter_purchases(sales).filter(is_recent))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum(F.pow("units", 2)).alias("squares"))
    )
    mean = null_as_zero("units") / demand_days
    variance = greatest(null_as_zero("squares") / demand_days - mean * mean, lit(0.0))
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(variance * lead_days)
    reorder_level = col("reorder_level")
    suggested_level = ceil(mean * lead_days + safety_stock)
    verdict = (
        when(reorder_level.isNull(), "not set")
        .when(reorder_level < suggested_level, "too low")
        .when(reorder_level > OVERSTOCK_FACTOR * suggested_level, "too high")
        .otherwise("fitting")
    )
    products = inventory.dropna(subset="product_id").join(demand, "product_id", "left")
    return products.select(
        "product_id",
        "supplier",
        reorder_level,
        mean.alias("daily_demand"),
        safety_stock.alias("safety_stock"),
        suggested_level.alias("suggested_level"),
        verdict.alias("verdict"),
    )


def find_dead_stock(
    sales: DataFrame, inventory: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return in-stock products with no purchases in the last ``idle_days``, with stock value."""
    purchases = filter_purchases(sales).filter(col("sale_date") <= as_of)
    last_sales = purchases.groupBy("product_id").agg(
        F.max("sale_date").alias("last_sold")
    )
    return (
        inventory.filter(isnotnull("product_id") & (col("stock_qty") > 0))
        .join(last_sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            "supplier",
            "stock_qty",
            (col("stock_qty") * col("unit_cost"))
            .cast(AMOUNT_TYPE)
            .alias("stock_value"),
            "last_sold",
            datediff(lit(as_of), "last_sold").alias("days_idle"),
        )
        .filter(isnull("last_sold") | (col("days_idle") >= idle_days))
    )


def find_stockout_periods(sales: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each run of consecutive zero-stock reports and the units sold during the stockout.

    A product's reports and sales form one timeline with at most two rows per day. Each nonzero
    stock report ends a segment, and segments that contain a zero-stock report are stockouts.
    """
    stock = col("stock_qty")
    window = _build_timeline_window()
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    events = _union_counts_and_sales(sales, reports).withColumns(
        {
            "stretch": count_if(stock != 0).over(preceding_window),
            "is_out": last(stock, ignorenulls=True).over(running_window) == 0,
        }
    )
    stockout_date = F.min(when(stock == 0, col("day")))
    restock_date = F.max(when(stock != 0, col("day")))
    return (
        events.groupBy("product_id", "stretch")
        .agg(
            stockout_date.alias("out_from"),
            restock_date.alias("back_on"),
            count_if(stock == 0).alias("zero_reports"),
            datediff(restock_date, stockout_date).alias("days_out"),
            null_as_zero(F.sum(when(col("is_out"), col("units")))).alias(
                "units_sold_meanwhile"
            ),
        )
        .filter(col("zero_reports") > 0)
        .drop("stretch")
    )


def reconcile_stock_counts(sales: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile each stock count with the previous count and the units sold in between.

    More stock than expected implies a delivery. Less is an ``unexplained_loss``: breakage,
    theft, or unreported sales. A count is assumed to precede sales on the same day.
    """
    stock = col("stock_qty")
    window = _build_timeline_window()
    counts = (
        _union_counts_and_sales(sales, reports)
        .withColumn("sold_so_far", null_as_zero(F.sum("units").over(window)))
        .dropna(subset="stock_qty")
    )
    periods = counts.select(
        "product_id",
        lag("day").over(window).alias("previous_count_on"),
        col("day").alias("counted_on"),
        lag(stock).over(window).alias("previous_stock"),
        (col("sold_so_far") - lag("sold_so_far").over(window)).alias("units_sold"),
        stock,
    )
    surplus = col("units_sold") + stock - col("previous_stock")
    return periods.dropna(subset="previous_count_on").withColumns(
        {
            "implied_receipts": greatest(surplus, lit(0)),
            "unexplained_loss": greatest(-surplus, lit(0)),
        }
    )


def compute_month_end_value(reports: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end stock totals per category from each product's latest report.

    Negative or null stock counts as zero, and stock without a cost is valued at zero. A report's
    metrics are added in its month and reversed in the month of the product's next report, so the
    totals are running sums and no row is needed for every product and month.
    """
    eligible_reports = reports.dropna(subset="product_id").filter(
        col("last_updated") <= as_of
    )
    monthly_reports = keep_first_per_key(
        eligible_reports.withColumn("month", truncate_to_month("last_updated")),
        ["product_id", "month"],
        report_dedup_order(),
    )
    next_report_month = lead("month").over(
        Window.partitionBy("product_id").orderBy("month")
    )
    signed_entries = array(
        struct(col("month").alias("stock_month"), lit(1).alias("sign")),
        struct(col("replaced_in").alias("stock_month"), lit(-1).alias("sign")),
    )
    units = greatest(col("stock_qty").cast("bigint"), lit(0))
    metrics = {
        "products": lit(1),
        "stock_units": units,
        "stock_value": null_as_zero(units * col("unit_cost")).cast(AMOUNT_TYPE),
    }
    movements = (
        monthly_reports.withColumn("replaced_in", next_report_month)
        .select("*", inline(signed_entries))
        .dropna(subset="stock_month")
        .groupBy("category", "stock_month")
        .agg(
            *(F.sum(col("sign") * value).alias(name) for name, value in metrics.items())
        )
    )
    window = Window.partitionBy("category").orderBy("stock_month")
    valid_until = coalesce(add_months(lead("stock_month").over(window), -1), lit(as_of))
    balances = movements.withColumns(
        {"until": valid_until, **{name: F.sum(name).over(window) for name in metrics}}
    )
    exploded_month = explode(
        sequence("stock_month", "until", make_ym_interval(months=lit(1)))
    )
    active_balances = balances.filter(col("products") > 0)
    return active_balances.select(
        exploded_month.alias("stock_month"), "category", *metrics
    )


def _aggregate_daily_units(sales: DataFrame) -> DataFrame:
    grouped_sales = sales.groupBy("product_id", col("sale_date").alias("day"))
    return grouped_sales.agg(F.sum("quantity").alias("units"))


def _union_counts_and_sales(sales: DataFrame, reports: DataFrame) -> DataFrame:
    """Union each product's daily stock counts (``stock_qty``) and daily sales (``units``)."""
    counts = daily_reports(reports, "stock_qty").withColumnRenamed(
        "last_updated", "day"
    )
    return union_by_name([counts, _aggregate_daily_units(sales)])


def _build_timeline_window() -> WindowSpec:
    """Build a per-product window over ``_union_counts_and_sales``, by day with counts first."""
    return Window.partitionBy("product_id").orderBy("day", asc_nulls_last("stock_qty"))
