"""Historical queries: table version time travel and SCD Type 2 loyalty tier history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from feedmill.functions.dates import timestamp_ntz_literal, truncate_to_month
from feedmill.operators.joins import union_by_name
from feedmill.operators.survivors import keep_first_per_key
from feedmill.plans import silver
from feedmill.sources.feeds import INGESTED_AT
from feedmill.storage.table import Table

TRACKED_STOCK_COLUMNS = ("stock_qty", "unit_cost", "last_updated")


def read_versions(table: Table, version_numbers: Sequence[int]) -> DataFrame:
    """Union the given table versions, adding ``version_no`` as the first column."""
    return union_by_name(
        table.read(n).select(lit(n).alias("version_no"), "*") for n in version_numbers
    )


def backfill_inventory(
    raw: DataFrame, table: Table, cutoffs: Sequence[datetime]
) -> list[int]:
    """Write a Silver inventory snapshot as of each cutoff (exclusive), then a current snapshot.

    Returns the version numbers written.
    """
    snapshots = [
        raw.filter(col(INGESTED_AT) < timestamp_ntz_literal(cutoff))
        for cutoff in sorted(cutoffs)
    ]
    return [table.overwrite(silver.inventory(df)).number for df in [*snapshots, raw]]


def inventory_changes(versions: DataFrame) -> DataFrame:
    """Label each product "added", "changed" or "same" relative to the previous version."""
    product_window = Window.partitionBy("product_id").orderBy("version_no")
    tracked_values = struct(*TRACKED_STOCK_COLUMNS)
    in_previous_version = (
        lag("version_no").over(product_window).eqNullSafe(col("version_no") - 1)
    )
    change_type = (
        when(~in_previous_version, "added")
        .when(lag(tracked_values).over(product_window) == tracked_values, "same")
        .otherwise("changed")
    )
    return versions.select(
        "version_no",
        "product_id",
        *TRACKED_STOCK_COLUMNS,
        change_type.alias("change_type")
    )


def tier_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and continuous loyalty tier period.

    Consecutive duplicates are dropped within each month first, so the per-customer window only
    processes tier changes plus one row per month, however often the record is resent.
    """
    with_id = customers.dropna(subset="customer_id")
    records = keep_first_per_key(
        with_id, ["customer_id", INGESTED_AT], silver.customer_dedup_order()
    ).select(
        "customer_id",
        "loyalty_tier",
        col(INGESTED_AT).alias("valid_from"),
        truncate_to_month(to_date(INGESTED_AT)).alias("month"),
    )
    tier_changes = _filter_tier_changes(
        _filter_tier_changes(records, ["customer_id", "month"]), ["customer_id"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return tier_changes.select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        "loyalty_tier",
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def _filter_tier_changes(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    # Wrapping the tier in a struct distinguishes a null tier from a missing previous row.
    tier = struct("loyalty_tier")
    is_unchanged = (
        lag(tier)
        .over(Window.partitionBy(partition_cols).orderBy("valid_from"))
        .eqNullSafe(tier)
    )
    return df.withColumn("repeats", is_unchanged).filter("NOT repeats").drop("repeats")
