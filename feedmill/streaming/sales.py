"""Incrementally maintain Silver sales and the derived Gold tables from a stream of Bronze rows.

Duplicate sales can arrive many months apart, so each batch is deduplicated and then matched
against the same dates in a single Silver table. Those dates are reaggregated and the deltas are
applied to the product and customer totals. The Gold rows affected by the batch are then replaced.
Every step is idempotent, so restarts are safe.

The jobs share the Silver table and the totals, so concurrent jobs must run in the same
application, where a lock serializes their merges.
"""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.plans import gold, merges, silver
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.partitioning import (
    day_partition_expr,
    hash_bucket_expr,
    lookup_by_keys,
    upsert,
)
from feedmill.storage.scratch import materialize_compact
from feedmill.storage.table import Table
from feedmill.streaming.runtime import (
    Source,
    StreamOptions,
    prepare_target_table,
    start_job,
)

LIVE_SALES = "live_sales"
LIVE_TOTALS = "live_sales_totals"
LIVE_CUSTOMERS = "live_customers"

_merge_lock = Lock()


def keep_sales(
    sales: Source, state: Namespace, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append deduplicated sales, including invalid ones, to ``live_sales`` in ``state``."""
    table = _live_sales_table(sales, state)

    def process_batch(_: int, batch_df: DataFrame) -> None:
        with _merge_lock:
            merges.append_new_sales(table, batch_df)

    return start_job([sales], process_batch, table, options)


def keep_daily_revenue(
    sales: Source,
    state: Namespace,
    table: Table,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert revenue for the dates affected by each batch, regardless of their age."""

    def process_batch(_: int, batch_df: DataFrame) -> None:
        with _merge_lock:
            merges.restate_days(state.table(LIVE_SALES), table, batch_df)

    schema = _empty_totals(sales, state, "sale_date").schema
    prepare_target_table(
        table, schema, hash_bucket_expr(state.spark, ["sale_date"]), sales
    )
    return start_job([sales], process_batch, table, options)


def keep_product_performance(
    sales: Source,
    state: Namespace,
    table: Table,
    inventory: Table,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the products affected by each batch, enriched from the inventory table."""
    key = ["product_id"]

    def process_batch(_: int, batch_df: DataFrame) -> None:
        changed_keys = materialize_compact(
            _merge_sales_batch(batch_df, state).select(key).distinct()
        )
        totals_df = gold.lookup_totals(state.table(LIVE_TOTALS), changed_keys)
        upsert(table, gold.product_performance(totals_df, inventory.read()), key)

    schema = gold.product_performance(
        _empty_totals(sales, state, *key), inventory.read()
    ).schema
    prepare_target_table(table, schema, hash_bucket_expr(state.spark, key), sales)
    return start_job([sales], process_batch, table, options)


def keep_customer_summary(
    sales: Source,
    records: Source,
    state: Namespace,
    table: Table,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the summary of each customer whose record or sales changed in the batch.

    Sales that arrive before their customer record are held as aggregates in the totals table,
    whereas a stream-stream join would have to buffer every row.
    """
    key = ["customer_id"]
    customers = state.table(LIVE_CUSTOMERS)

    def build_summary(customers_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        return customers_df.select(*key, "customer_name", "loyalty_tier").join(
            totals_df, key, "left"
        )

    def process_batch(_: int, sales_df: DataFrame, customers_df: DataFrame) -> None:
        buyer_keys = _merge_sales_batch(sales_df, state).select(key)
        changed_keys = (
            merges.upsert_customers(customers, customers_df)
            .batch.select(key)
            .union(buyer_keys)
        )
        changed_keys = materialize_compact(changed_keys.distinct())
        totals_df = gold.lookup_totals(state.table(LIVE_TOTALS), changed_keys)
        upsert(
            table,
            build_summary(lookup_by_keys(customers, changed_keys), totals_df),
            key,
        )

    empty_df = silver.customers(records.no_rows())
    bucket_expr = hash_bucket_expr(state.spark, key)
    prepare_target_table(customers, empty_df.schema, bucket_expr, records)
    prepare_target_table(
        table,
        build_summary(empty_df, _empty_totals(sales, state, *key)).schema,
        bucket_expr,
        sales,
        records,
    )
    return start_job([sales, records], process_batch, table, options)


def _merge_sales_batch(batch_df: DataFrame, state: Namespace) -> DataFrame:
    """Merge a batch of Bronze sales into the shared table and totals; return its valid sales."""
    with _merge_lock:
        merge = merges.merge_sales(state.table(LIVE_SALES), batch_df)
        precomputed_changes = {(merge.version, merge.version + 1): merge.changes()}
        gold.update_totals(
            state.table(LIVE_TOTALS), state.table(LIVE_SALES), precomputed_changes
        )
    return silver.valid_sales(merge.batch)


def _live_sales_table(sales: Source, state: Namespace) -> Table:
    table = state.table(LIVE_SALES)
    with _merge_lock:
        schema = silver.sales(sales.no_rows()).schema
        prepare_target_table(
            table, schema, day_partition_expr(state.spark, "sale_date"), sales
        )
    return table


def _empty_totals(sales: Source, state: Namespace, grain: str) -> DataFrame:
    return gold.totals_by(
        silver.valid_sales(_live_sales_table(sales, state).read(only=())), grain
    )
