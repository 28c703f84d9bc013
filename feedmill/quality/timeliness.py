"""Timeliness reports on vendor delivery cadence and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    median,
    to_date,
)

from feedmill.functions.numbers import null_as_zero, safe_divide
from feedmill.functions.text import vendor_of
from feedmill.plans import silver
from feedmill.sources.feeds import INGESTED_AT, SOURCE_FILE, Feed

# A vendor is overdue once the time since its last load exceeds this multiple of its median gap.
OVERDUE_GAP_FACTOR = 3


def delivery_cadence(raw: DataFrame, feed: Feed) -> DataFrame:
    """Report each vendor's delivery frequency, longest gap and overdue status for a feed.

    Staleness is measured against the feed's latest load from any vendor. The windows run over one
    row per vendor and day.
    """
    load_dates = raw.select(
        vendor_of(SOURCE_FILE).alias("vendor"), to_date(INGESTED_AT).alias("day")
    )
    previous_load_date = lag("day").over(Window.partitionBy("vendor").orderBy("day"))
    vendor_stats = (
        load_dates.distinct()
        .withColumn("gap", datediff("day", previous_load_date))
        .groupBy(lit(feed.name).alias("feed"), "vendor")
        .agg(
            count("*").alias("load_days"),
            F.max("day").alias("last_load"),
            median("gap").alias("usual_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    days_since_load = datediff(
        vendor_stats.agg(F.max("last_load")).scalar(), "last_load"
    )
    is_overdue = col("silent_days") > OVERDUE_GAP_FACTOR * col("usual_gap_days")
    return vendor_stats.withColumn("silent_days", days_since_load).withColumn(
        "is_overdue", is_overdue
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Aggregate valid sales by days until first ingestion, with cumulative arrival shares.

    The shares indicate how complete a recent day's revenue is. A sale dated after its ingestion
    has a delay of 0. The window runs over one row per distinct delay.
    """
    grouped_sales = silver.clean_sales(raw).groupBy(*silver.SALE_KEY)
    arrivals = silver.flag_sales(
        grouped_sales.agg(F.min(INGESTED_AT).alias("arrived_at"))
    )
    delay_days = greatest(datediff("arrived_at", "sale_date"), lit(0))
    totals_by_delay = (
        arrivals.filter("is_valid_record")
        .groupBy(delay_days.alias("delay_days"))
        .agg(
            count("*").alias("sale_rows"),
            null_as_zero(F.sum("line_revenue")).alias("revenue"),
        )
    )
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = {
        "rows_arrived_share": F.sum("sale_rows"),
        "revenue_arrived_share": F.sum("revenue"),
    }
    return totals_by_delay.withColumns(
        {
            name: safe_divide(total.over(running_window), total.over(full_window))
            for name, total in metrics.items()
        }
    )
