"""Named queries that run the layer jobs on a dataset and return their output.

Each query uses its own temporary lakehouse, so it can run on production extracts without
modifying production tables. The underlying functions take their target namespaces as arguments.
Queries whose table is not built by a layer job can persist it to the lakehouse passed as ``into``.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id, to_date

from feedmill.dataset import open_dataset
from feedmill.operators.joins import union_by_name
from feedmill.plans import (
    bronze,
    dashboard,
    erasure,
    gold,
    history,
    merges,
    refresh,
    retraction,
    silver,
    update,
)
from feedmill.session import run_concurrently
from feedmill.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INGESTED_AT,
    INVENTORY,
    SALES,
    SOURCE_FILE,
    Feed,
)
from feedmill.sources.replay import restore_feeds, restore_files, split_by_arrival
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.partitioning import day_partition_expr, hash_bucket_expr
from feedmill.storage.scratch import materialize, scratch_folder, scratch_scope
from feedmill.storage.table import Table
from feedmill.streaming import ingest

FIRST_LOAD_AT = datetime(2024, 8, 15)
INVENTORY_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 4, 1))
RECALLED_VENDOR = "v01"
RECALLED_DAYS = (date(2024, 1, 1), date(2024, 3, 31))
ACTIVE_SINCE = date(2023, 7, 1)


def bronze_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed sales CSV files into Bronze, including malformed lines."""
    return _ingest_feed(spark, data_dir, SALES)


def bronze_inventory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed inventory CSV files into Bronze, including malformed lines."""
    return _ingest_feed(spark, data_dir, INVENTORY)


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed customer CSV files into Bronze, including malformed lines."""
    return _ingest_feed(spark, data_dir, CUSTOMERS)


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds into Bronze and report row and missing-value counts."""
    namespace = Lakehouse.temporary(spark).bronze
    with _temp_landing_dir(spark, data_dir, FEEDS) as landing_dir:
        return bronze.load_layer(landing_dir, namespace)


def bronze_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and report each Bronze column with its populated row count."""
    namespace = Lakehouse.temporary(spark).bronze
    with _temp_landing_dir(spark, data_dir, FEEDS) as landing_dir:
        bronze.load_layer(landing_dir, namespace)
    return bronze.schema_report(namespace)


def bronze_unmatched_fields(
    spark: SparkSession, data_dir: str, into: Lakehouse | None = None
) -> DataFrame:
    """Write landed values that match no Bronze column (e.g. after a rename) to a side table."""
    namespace = (into or Lakehouse.temporary(spark)).bronze
    with _temp_landing_dir(spark, data_dir, FEEDS) as landing_dir:
        return bronze.store_unmatched_fields(landing_dir, namespace)


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Load the sales files in three incremental runs and report which run loaded each file.

    The first run loads the files that arrived by ``first_run_at``, the second loads the rest,
    and the third finds no new files.
    """
    archive = open_dataset(spark, data_dir).archive(SALES)
    namespace = Lakehouse.temporary(spark).bronze
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        for batch in split_by_arrival(archive, first_run_at):
            restore_files(batch, f"{landing_dir}/{SALES.name}")
            ingest.load_new_files(landing_dir, SALES, namespace)
        ingest.load_new_files(landing_dir, SALES, namespace)
    return ingest.loaded_files(SALES, namespace)


def schema_enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed files whose header matches the schema to Bronze, and report on every file."""
    dataset = open_dataset(spark, data_dir)
    namespace = Lakehouse.temporary(spark).bronze

    def append_feed(feed: Feed) -> DataFrame:
        bronze.adopt_extract(dataset.raw(feed), feed, namespace)
        return bronze.append_conforming(dataset.landed(feed), namespace)

    return union_by_name(
        run_concurrently(spark, [partial(append_feed, feed) for feed in FEEDS])
    )


def corrupt_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from all landed files, with their location and field counts."""
    dataset = open_dataset(spark, data_dir)
    deliveries = run_concurrently(
        spark, [partial(dataset.landed, feed) for feed in FEEDS]
    )
    return bronze.quarantine_corrupt_records(
        deliveries, Lakehouse.temporary(spark).bronze
    )


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed, deduplicated and flagged sales, including invalid rows."""
    return _build_silver_table(spark, data_dir, SALES).read()


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned stock report for each product, with a low-stock flag."""
    return _build_silver_table(spark, data_dir, INVENTORY).read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer record with a standardised name, email, phone and tier."""
    return _build_silver_table(spark, data_dir, CUSTOMERS).read()


def customer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer."""
    return open_dataset(spark, data_dir).current_customers()


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver layer and report input and output row counts."""
    return silver.build_layer(
        _read_raw_feeds(spark, data_dir), Lakehouse.temporary(spark).silver
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, transactions, units and average order value, ordered by date."""
    df = gold.daily_revenue(open_dataset(spark, data_dir).valid_sales())
    return (
        Lakehouse.temporary(spark).gold.store("daily_revenue", df).orderBy("sale_date")
    )


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, average price and gross margin per product, highest revenue first."""
    dataset = open_dataset(spark, data_dir)
    df = gold.product_performance(
        gold.product_totals(dataset.valid_sales()), dataset.inventory()
    )
    stored = Lakehouse.temporary(spark).gold.store("product_performance", df)
    return stored.orderBy(desc("total_revenue"), "product_id")


def gold_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock turnover and reorder urgency per product, highest turnover first."""
    dataset = open_dataset(spark, data_dir)
    df = gold.inventory_health(
        gold.product_totals(dataset.valid_sales()), dataset.inventory()
    )
    stored = Lakehouse.temporary(spark).gold.store("inventory_health", df)
    return stored.orderBy(desc("inventory_turnover_ratio"), "product_id")


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer record with orders, spend and purchase dates, highest spend first."""
    dataset = open_dataset(spark, data_dir)
    df = gold.customer_summary(
        gold.customer_totals(dataset.valid_sales()), dataset.customers()
    )
    stored = Lakehouse.temporary(spark).gold.store("customer_summary", df)
    # The partition id salts the sort key, spreading a skewed customer's records over several tasks.
    return stored.orderBy(desc("total_spend"), "customer_id", spark_partition_id())


def gold_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with revenue, orders, buyers, products and the reporting period."""
    df = gold.executive_kpis(
        gold.aggregate_all_grains(open_dataset(spark, data_dir).valid_sales())
    )
    return Lakehouse.temporary(spark).gold.store("executive_kpis", df)


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, rebuild the Gold layer from it and report the control totals."""
    lakehouse = Lakehouse.temporary(spark)
    silver.rebuild(_read_raw_feeds(spark, data_dir), lakehouse.silver)
    return gold.build_layer(lakehouse.silver, lakehouse.gold)


def gold_sql_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and query it in SQL for each category's revenue from products due for reorder."""
    lakehouse = Lakehouse.temporary(spark)
    silver.rebuild(_read_raw_feeds(spark, data_dir), lakehouse.silver)
    gold.update_layer(lakehouse.silver, lakehouse.gold)
    return dashboard.revenue_at_risk(lakehouse.gold)


def delivery_retraction(
    spark: SparkSession,
    data_dir: str,
    vendor: str = RECALLED_VENDOR,
    days: tuple[date, date] = RECALLED_DAYS,
) -> DataFrame:
    """Withdraw the sales files a vendor delivered in a date range and report the daily impact."""
    lakehouse = _bootstrap_lakehouse(spark, data_dir, FEEDS)
    gold.update_layer(lakehouse.silver, lakehouse.gold)
    sales = lakehouse.silver.table(SALES.name)
    daily_revenue = lakehouse.gold.table("daily_revenue")
    sales_before = sales.read()
    previous_revenue = daily_revenue.read().select(
        "sale_date", col("total_revenue").alias("previous_revenue")
    )

    ingested = lakehouse.bronze.read(SALES.table).filter(
        to_date(INGESTED_AT).between(*days)
    )
    recalled_files = ingested.select(SOURCE_FILE).filter(
        col(SOURCE_FILE).startswith(f"{vendor}_")
    )
    recalled_files = materialize(recalled_files.distinct())
    retraction.withdraw_files(lakehouse, recalled_files)
    impact = retraction.withdrawal_impact_by_day(
        sales_before, sales.read(), recalled_files
    )
    return impact.join(previous_revenue, "sale_date", "left").join(
        daily_revenue.read(), "sale_date", "left"
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVE_SINCE
) -> DataFrame:
    """Erase the PII of customers inactive since ``cutoff`` and count what remains in each layer."""
    lakehouse = _bootstrap_lakehouse(spark, data_dir, [SALES, CUSTOMERS])
    customer_totals = gold.customer_totals(
        silver.valid_sales(lakehouse.silver.read(SALES.name))
    )
    summary = gold.customer_summary(
        customer_totals, lakehouse.silver.read(CUSTOMERS.name)
    )
    lakehouse.gold.table("customer_summary").overwrite(summary)
    erasure.erase_inactive(lakehouse, cutoff)
    return erasure.audit_erasure(lakehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from the landed CSV files and return the executive summary."""
    lakehouse = Lakehouse.temporary(spark)
    with _temp_landing_dir(spark, data_dir, FEEDS) as landing_dir:
        refresh.start(landing_dir, lakehouse)
    return refresh.summary(lakehouse)


def full_refresh_resume(
    spark: SparkSession, data_dir: str, stop_after: str = "silver.sales"
) -> DataFrame:
    """Stop a full refresh partway, resume it, and report which run wrote each table."""
    lakehouse = Lakehouse.temporary(spark)
    with _temp_landing_dir(spark, data_dir, FEEDS) as landing_dir:
        refresh.start(landing_dir, lakehouse, stop_after)
    refresh.resume(lakehouse)
    return refresh.table_states(lakehouse)


def incremental_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Run a full refresh on files landed by ``first_run_at``, then load the rest incrementally.

    Returns the executive summary, which matches that of a single full refresh over all files.
    """
    dataset = open_dataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    feed_batches = [
        split_by_arrival(dataset.archive(feed), first_run_at) for feed in FEEDS
    ]
    with _temp_landing_dir(spark, data_dir) as landing_dir:
        for job, archives in zip((refresh.start, update.run), zip(*feed_batches)):
            restore_feeds(spark, dict(zip(FEEDS, archives)), landing_dir)
            job(landing_dir, lakehouse)
    return refresh.summary(lakehouse)


def silver_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed sales into Silver and return every row with its merge action."""
    dataset = open_dataset(spark, data_dir)
    table = Lakehouse.temporary(spark).silver.table(SALES.name)
    dataset.store_sales(table)
    return merges.merge_sales(table, dataset.landed(SALES).rows()).labelled_rows()


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed stock reports into Silver and return every row with its merge action."""
    dataset = open_dataset(spark, data_dir)
    table = Lakehouse.temporary(spark).silver.table(INVENTORY.name)
    table.overwrite(
        dataset.inventory(), partition_by=hash_bucket_expr(spark, ["product_id"])
    )
    return merges.upsert_inventory(
        table, dataset.landed(INVENTORY).rows()
    ).labelled_rows()


def customer_upsert(
    spark: SparkSession, data_dir: str, into: Lakehouse | None = None
) -> DataFrame:
    """Upsert the landed customer records and return each current record with its merge action."""
    dataset = open_dataset(spark, data_dir)
    table = (into or Lakehouse.temporary(spark)).silver.table("current_customers")
    table.overwrite(
        dataset.current_customers(),
        partition_by=hash_bucket_expr(spark, ["customer_id"]),
    )
    return merges.upsert_customers(
        table, dataset.landed(CUSTOMERS).rows()
    ).labelled_rows()


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily revenue with new and late-arriving sales, and report the change per day."""
    dataset = open_dataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    sales = lakehouse.silver.table(SALES.name)
    daily_revenue = lakehouse.gold.table("daily_revenue")
    dataset.store_sales(sales)
    initial_revenue = gold.daily_revenue(silver.valid_sales(sales.read()))
    daily_revenue.overwrite(
        initial_revenue, partition_by=hash_bucket_expr(spark, ["sale_date"])
    )
    return merges.restate_daily_revenue(
        sales, daily_revenue, dataset.landed(SALES).rows()
    )


def customer_tier_history(
    spark: SparkSession, data_dir: str, into: Lakehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's loyalty tier."""
    df = history.tier_history(open_dataset(spark, data_dir).customers())
    return (into or Lakehouse.temporary(spark)).silver.store(
        "customer_tier_history", df
    )


def inventory_version_read(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = INVENTORY_CUTOFFS,
) -> DataFrame:
    """Snapshot inventory as of each cutoff and as of now, and list the changes between versions."""
    table = Lakehouse.temporary(spark).silver.table(INVENTORY.name)
    raw = open_dataset(spark, data_dir).raw(INVENTORY)
    version_numbers = history.backfill_inventory(raw, table, cutoffs)
    return history.inventory_changes(history.read_versions(table, version_numbers))


def gold_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate rolling back daily revenue after a refresh that read only the latest files.

    Returns the good, bad and restored versions. Only the restored one has ``is_current`` set.
    """
    dataset = open_dataset(spark, data_dir)
    table = Lakehouse.temporary(spark).gold.table("daily_revenue")
    good_version = table.overwrite(dataset.daily_revenue())
    latest_sales = silver.valid_sales(silver.sales(dataset.landed(SALES).rows()))
    table.overwrite(gold.daily_revenue(latest_sales))
    table.restore(good_version.number)
    versions = history.read_versions(
        table, [version.number for version in table.history()]
    )
    return versions.withColumn(
        "is_current", col("version_no") == table.current().number
    )


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    namespace = Lakehouse.temporary(spark).bronze
    with _temp_landing_dir(spark, data_dir, [feed]) as landing_dir:
        return bronze.load_feed(landing_dir, feed, namespace)


def _build_silver_table(spark: SparkSession, data_dir: str, feed: Feed) -> Table:
    namespace = Lakehouse.temporary(spark).silver
    silver.rebuild({feed: open_dataset(spark, data_dir).raw(feed)}, namespace)
    return namespace.table(feed.name)


def _bootstrap_lakehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Lakehouse:
    """Create a temporary lakehouse, load the raw feeds into Bronze and build Silver from them."""
    dataset = open_dataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    jobs = [
        partial(bronze.adopt_extract, dataset.raw(feed), feed, lakehouse.bronze)
        for feed in feeds
    ]
    run_concurrently(spark, jobs)
    silver.rebuild(
        {feed: lakehouse.bronze.read(feed.table) for feed in feeds}, lakehouse.silver
    )
    return lakehouse


@contextmanager
def _temp_landing_dir(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = ()
) -> Iterator[str]:
    """Yield a temporary landing directory populated with the feeds' archived files."""
    with scratch_scope():
        dataset = open_dataset(spark, data_dir)
        landing_dir = scratch_folder(spark).path
        restore_feeds(
            spark, {feed: dataset.archive(feed) for feed in feeds}, landing_dir
        )
        yield landing_dir


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    dataset = open_dataset(spark, data_dir)
    return {feed: dataset.raw(feed) for feed in FEEDS}
