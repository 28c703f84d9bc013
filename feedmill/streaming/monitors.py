"""Streaming operational monitors for low stock and per-vendor feed quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.numbers import safe_divide
from feedmill.functions.text import vendor_of
from feedmill.operators.joins import union_by_name
from feedmill.plans import gold, merges, silver
from feedmill.sources.feeds import INGESTED_AT, SOURCE_FILE
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.partitioning import hash_bucket_expr, lookup_by_keys, upsert
from feedmill.storage.scratch import materialize
from feedmill.storage.table import Table
from feedmill.streaming.runtime import (
    BATCH_TAG,
    Source,
    StreamOptions,
    is_batch_committed,
    prepare_target_table,
    start_job,
)

LIVE_INVENTORY = "live_inventory"

QUALITY_WINDOW = "24 hours"
QUALITY_SLIDE = "6 hours"
WINDOW_KEY = ["vendor", "window_start"]


def keep_low_stock(
    reports: Source,
    state: Namespace,
    table: Table,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a table of products that need reordering, based on their latest stock report.

    ``state`` stores the latest report per product, so older reports that arrive out of order are
    ignored. Restocked products are deleted from the table.
    """
    key = ["product_id"]
    inventory = state.table(LIVE_INVENTORY)
    urgency = gold.reorder_urgency().alias("reorder_urgency")
    output_cols = [
        *key,
        "supplier",
        "stock_qty",
        "reorder_level",
        "last_updated",
        urgency,
    ]

    def process_batch(_: int, batch_df: DataFrame) -> None:
        changed_keys = merges.upsert_inventory(inventory, batch_df).batch.select(key)
        is_well_stocked = ~gold.needs_reorder(col("reorder_urgency"))
        upsert(
            table,
            lookup_by_keys(inventory, changed_keys).select(output_cols),
            key,
            is_well_stocked,
        )

    empty_df = silver.inventory(reports.no_rows())
    bucket_expr = hash_bucket_expr(state.spark, key)
    prepare_target_table(inventory, empty_df.schema, bucket_expr, reports)
    prepare_target_table(
        table, empty_df.select(output_cols).schema, bucket_expr, reports
    )
    return start_job([reports], process_batch, table, options)


def keep_feed_quality(
    sales: Source, table: Table, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain per-vendor counts of invalid sales rows over sliding ingestion-time windows.

    Windows stay open for late files. Counts are committed atomically with the batch ID, so a
    replayed batch is not double-counted.
    """

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        if not is_batch_committed(table, batch_id):
            batch_counts = materialize(_window_counts(batch_df))
            partitions = table.partitions_of(batch_counts)
            merged_counts = _sum_window_counts(
                union_by_name([table.read(only=partitions), batch_counts]).drop(
                    "invalid_share"
                )
            )
            table.replace(partitions, merged_counts, {BATCH_TAG: batch_id})

    schema = _window_counts(sales.no_rows()).schema
    prepare_target_table(
        table, schema, hash_bucket_expr(table.spark, ["window_start"]), sales
    )
    return start_job([sales], process_batch, table, options)


def _window_counts(raw_df: DataFrame) -> DataFrame:
    metric_conditions = {
        "total_rows": lit(True),
        "missing_customer": col("has_null_customer"),
        "missing_price": col("has_null_price"),
        "missing_date": isnull("sale_date"),
        "invalid_rows": ~col("is_valid_record"),
    }
    flags_df = silver.flag_sales(silver.clean_sales(raw_df)).select(
        vendor_of(SOURCE_FILE).alias("vendor"),
        window(INGESTED_AT, QUALITY_WINDOW, QUALITY_SLIDE).start.alias("window_start"),
        *(
            condition.cast("int").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    return _sum_window_counts(flags_df)


def _sum_window_counts(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in counts_df.drop(*WINDOW_KEY).columns
    )
    invalid_share = safe_divide(col("invalid_rows"), col("total_rows"))
    return (
        counts_df.groupBy(WINDOW_KEY)
        .agg(*sum_exprs)
        .withColumn("invalid_share", invalid_share)
    )
