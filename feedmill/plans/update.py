"""Scheduled incremental update: ingest new files and propagate only their changes to Gold.

Each table is tagged with its source versions in the same commit that publishes its rows. An
interrupted update can therefore be completed by rerunning it, and an update that finds no new data
writes no tables.
"""

from functools import partial

from pyspark.sql import DataFrame

from feedmill.plans import bronze, gold, merges, refresh, silver
from feedmill.session import run_concurrently
from feedmill.sources.feeds import CUSTOMERS, FEEDS, INVENTORY, SALES, Feed
from feedmill.sources.landing import feed_paths
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.scratch import scratch_scope
from feedmill.storage.table import Table, Tags
from feedmill.streaming import ingest


def _append_customers(table: Table, delivery: DataFrame, tags: Tags) -> None:
    table.append(silver.customers(delivery), tags)


MERGE_FUNCTIONS = {
    SALES: merges.merge_sales,
    INVENTORY: merges.upsert_inventory,
    CUSTOMERS: _append_customers,
}


def run(landing_dir: str, lakehouse: Lakehouse, strict: bool = False) -> None:
    """Incrementally update Bronze, Silver and Gold from the landing directory.

    The directory must contain at least one feed. Works both on an empty lakehouse and after a full
    refresh. If ``strict``, files whose header does not match the feed schema are rejected.
    """
    if refresh.is_unfinished(lakehouse):
        raise RuntimeError(
            "the latest full refresh is unfinished; resume it before updating"
        )
    spark = lakehouse.bronze.spark
    landed_feeds = [feed for feed in FEEDS if feed_paths(spark, landing_dir, feed)]
    if not landed_feeds:
        raise FileNotFoundError(f"{landing_dir} has no folder or CSV file of any feed")

    def update_feed(feed: Feed) -> None:
        lakehouse.bronze.table(feed.table).create(feed.bronze_schema)
        if feed in landed_feeds:
            ingest.load_new_files(landing_dir, feed, lakehouse.bronze, strict)
        with scratch_scope():
            _update_silver(feed, lakehouse)

    run_concurrently(spark, [partial(update_feed, feed) for feed in FEEDS])
    gold.update_layer(lakehouse.silver, lakehouse.gold)


def _update_silver(feed: Feed, lakehouse: Lakehouse) -> None:
    source = lakehouse.bronze.table(feed.table)
    target = lakehouse.silver.table(feed.name)
    source_version = source.version().number
    merged_version = target.tags().get(feed.table, -1)
    if merged_version == source_version:
        return
    changes = source.read_changes(merged_version, source_version)
    tags = {feed.table: source_version}
    df = bronze.exclude_withdrawn_files(
        changes[0] if changes else source.read(source_version), feed, lakehouse.bronze
    )
    if changes:
        MERGE_FUNCTIONS[feed](target, df, tags)
    else:
        silver.rebuild({feed: df}, lakehouse.silver, tags)
