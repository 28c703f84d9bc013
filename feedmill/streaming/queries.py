"""Named queries that backfill a streaming table by replaying a dataset through its job.

The data is replayed in out-of-order waves. Like a scheduled stream, the job stops after each wave
and restarts from its checkpoint. Each query returns the final table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.dataset import open_dataset
from feedmill.plans.silver import SALE_KEY
from feedmill.session import run_concurrently
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES, Feed
from feedmill.sources.replay import NUM_WAVES, BronzeReplay, restore_files, assign_wave
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.scratch import scratch_folder, scratch_scope
from feedmill.streaming import ingest, monitors, sales
from feedmill.streaming.runtime import StreamOptions, stream_from_folder


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed CSV file exactly once and return the Bronze sales table."""
    archive_df = open_dataset(spark, data_dir).archive(SALES)
    bronze = Lakehouse.temporary(spark).bronze
    with scratch_scope():
        landing_dir = scratch_folder(spark).path
        for wave in range(NUM_WAVES):
            wave_df = archive_df.filter(assign_wave("file_name") == wave)
            restore_files(wave_df, f"{landing_dir}/{SALES.name}")
            ingest.load_new_files(landing_dir, SALES, bronze)
    return bronze.read(SALES.table)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned and flagged sales, deduplicated no matter how late duplicates arrive."""
    silver = Lakehouse.temporary(spark).silver
    _replay_feeds(spark, data_dir, [SALES], partial(sales.keep_sales, state=silver))
    sales_df = silver.read(sales.LIVE_SALES)
    return sales_df.select(
        "sale_id", *SALE_KEY, "store_id", "is_valid_record", "line_revenue"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, accounting for late and duplicate sales."""
    return _build_live_table(
        Lakehouse.temporary(spark), data_dir, [SALES], sales.keep_daily_revenue
    )


def stream_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product revenue and margin from streaming sales and the inventory table."""
    lakehouse = Lakehouse.temporary(spark)
    inventory = lakehouse.silver.table(INVENTORY.name)
    inventory.overwrite(open_dataset(spark, data_dir).inventory())
    job = partial(sales.keep_product_performance, inventory=inventory)
    return _build_live_table(lakehouse, data_dir, [SALES], job)


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's details and spend, even if sales precede the customer record."""
    lakehouse = Lakehouse.temporary(spark)
    return _build_live_table(
        lakehouse, data_dir, [SALES, CUSTOMERS], sales.keep_customer_summary
    )


def stream_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that need reordering after replaying stock reports out of order."""
    return _build_live_table(
        Lakehouse.temporary(spark), data_dir, [INVENTORY], monitors.keep_low_stock
    )


def stream_feed_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-vendor sales quality metrics over 24-hour windows that slide every six hours."""
    table = Lakehouse.temporary(spark).gold.table("feed_quality")
    _replay_feeds(
        spark, data_dir, [SALES], partial(monitors.keep_feed_quality, table=table)
    )
    return table.read().drop("invalid_rows")


def _build_live_table(
    lakehouse: Lakehouse,
    data_dir: str,
    feeds: Sequence[Feed],
    job: Callable[..., StreamingQuery],
) -> DataFrame:
    table = lakehouse.gold.table("live")
    _replay_feeds(
        table.spark, data_dir, feeds, partial(job, state=lakehouse.silver, table=table)
    )
    return table.read()


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    job: Callable[..., StreamingQuery],
) -> None:
    dataset = open_dataset(spark, data_dir)
    with scratch_scope():
        replays = run_concurrently(
            spark, [partial(BronzeReplay, dataset.raw(feed)) for feed in feeds]
        )
        input_dirs = {feed: replay.inbox for feed, replay in zip(feeds, replays)}
        sources = [
            stream_from_folder(spark, path, feed, StreamOptions())
            for feed, path in input_dirs.items()
        ]
        for _ in zip(*replays):
            job(*sources).awaitTermination()
