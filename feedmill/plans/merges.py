"""Incremental merges of new deliveries into existing tables.

A merge reads only the partitions present in the delivery. It appends new rows and rewrites only
the partitions with updated rows, committing both as one version. It uses the same deduplication
order as a full rebuild, so the result matches a rebuild from all deliveries and the merge is
idempotent.

Most sales have no duplicates, which comparing key hashes is enough to establish. Only the rest are
compared row by row. A new sale is therefore shuffled once, to its partition, and an existing sale
is not shuffled at all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.operators.pruning import (
    key_hashes,
    find_candidate_matches,
    find_duplicate_hashes,
    split_by_hashes,
    exclude_matching_keys,
)
from feedmill.plans import gold, silver
from feedmill.storage.partitioning import upsert
from feedmill.storage.scratch import materialize_compact
from feedmill.storage.table import Table, Tags


@dataclass(frozen=True)
class Merge:
    """A merge of a source ``batch``, unique by key, into a ``version`` of the target ``table``.

    The batch consists of ``fresh`` rows, known to be new, and ``contested`` rows, which may match
    a target row. ``matches`` holds the source rows whose key exists in the target, each with a
    ``merge_action`` and a ``wins`` flag that is true if it replaces the target row. Unmatched
    target rows are labelled with ``idle_action``.
    """

    table: Table
    version: int
    fresh: DataFrame
    contested: DataFrame
    matches: DataFrame
    key: Sequence[str]
    idle_action: str

    @property
    def batch(self) -> DataFrame:
        return self.fresh.unionByName(self.contested)

    def inserted(self) -> DataFrame:
        matched_keys = self.matches.select(*self.key)
        return self.fresh.unionByName(
            join_nulls_equal(self.contested, matched_keys, self.key, "anti")
        )

    def replacing(self) -> DataFrame:
        return self.matches.filter("wins").drop("wins")

    def changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed by the merge."""
        updates = self.replacing().drop("merge_action")
        target = self.table.read(self.version, only=self.table.partitions_of(updates))
        candidates = find_candidate_matches(updates, target, self.key)
        replaced = join_nulls_equal(
            candidates, updates.select(*self.key), self.key, "semi"
        )
        return updates.unionByName(self.inserted()), replaced

    def labelled_rows(self) -> DataFrame:
        """Return the full merged table with a ``merge_action`` for each row.

        Only target rows that share a key hash with a matched source row take part in the join.
        """
        actions = self.matches.select(*self.key, "wins", "merge_action")
        target = self.table.read(self.version)
        candidates, unmatched = split_by_hashes(
            target, key_hashes(actions, self.key), self.key
        )
        not_replaced = join_nulls_equal(candidates, actions, self.key).filter(
            "wins IS NOT TRUE"
        )
        retained = union_by_name([not_replaced, unmatched])
        return union_by_name(
            [
                retained.drop("wins").fillna({"merge_action": self.idle_action}),
                self.replacing(),
                self.inserted().withColumn("merge_action", lit("inserted")),
            ]
        )


def merge_sales(table: Table, delivery: DataFrame, tags: Tags | None = None) -> Merge:
    """Merge new or late-arriving Bronze sales into Silver as "inserted", "replaced" or "kept"."""
    new_rows, candidates = _split_delivered_sales(table, delivery)
    action = when(col("wins"), "replaced").otherwise("kept")
    matches = _match_batch(
        candidates, table, silver.SALE_KEY, silver.sale_dedup_order(), action
    )
    return _write_merge(
        table, candidates, matches, silver.SALE_KEY, "kept", tags, new_rows
    )


def append_new_sales(table: Table, delivery: DataFrame) -> None:
    """Append sales that are not yet in Silver; unlike a merge, never replace existing rows."""
    key, (new_rows, candidates) = silver.SALE_KEY, _split_delivered_sales(
        table, delivery
    )
    target_keys = _read_merge_candidates(candidates, table, key).select(*key)
    table.append(
        new_rows.unionByName(join_nulls_equal(candidates, target_keys, key, "anti"))
    )


def upsert_inventory(
    table: Table, delivery: DataFrame, tags: Tags | None = None
) -> Merge:
    """Upsert Bronze stock reports; a product is "inserted", "updated", "stale" or "untouched"."""
    key = ["product_id"]
    batch = materialize_compact(silver.inventory(delivery))
    action = when(col("wins"), "updated").otherwise("stale")
    matches = _match_batch(batch, table, key, silver.report_dedup_order(), action)
    return _write_merge(table, batch, matches, key, "untouched", tags)


def upsert_customers(
    table: Table, delivery: DataFrame, tags: Tags | None = None
) -> Merge:
    """Upsert Bronze records into the current customers as "inserted", "updated" or "unchanged".

    A resent record with identical details updates the ingestion time but counts as unchanged.
    """
    key = ["customer_id"]
    batch = materialize_compact(silver.current_customers(silver.customers(delivery)))
    source_details, target_details = (
        struct(*(f"{prefix}{name}" for name in silver.CUSTOMER_DETAILS))
        for prefix in ("", "stored.")
    )
    action = when(
        col("wins") & (source_details != target_details), "updated"
    ).otherwise("unchanged")
    matches = _match_batch(
        batch,
        table,
        key,
        silver.customer_dedup_order(),
        action,
        silver.CUSTOMER_DETAILS,
    )
    return _write_merge(table, batch, matches, key, "unchanged", tags)


def restate_days(sales: Table, daily_revenue: Table, delivery: DataFrame) -> None:
    """Merge a delivery into Silver sales and recompute revenue for the days it covers.

    Every day in the delivery is recomputed, even if its sales did not change, so a rerun recovers
    from a failure between the two table writes.
    """
    partitions = sales.partitions_of(merge_sales(sales, delivery).batch)
    affected_sales = silver.valid_sales(sales.read(only=partitions))
    upsert(daily_revenue, gold.daily_revenue(affected_sales), ["sale_date"])


def restate_daily_revenue(
    sales: Table, daily_revenue: Table, delivery: DataFrame
) -> DataFrame:
    """Run ``restate_days`` and return every day with its current and previous revenue.

    ``day_status`` is "new", "restated" or "unchanged".
    """
    metrics = struct(*gold.METRICS_BY_GRAIN["sale_date"])
    before = daily_revenue.read().select("sale_date", metrics.alias("before"))
    restate_days(sales, daily_revenue, delivery)
    status = (
        when(isnull("before"), "new")
        .when(col("before") == metrics, "unchanged")
        .otherwise("restated")
    )
    return (
        daily_revenue.read()
        .join(before, "sale_date", "left")
        .withColumns(
            {"previous_revenue": col("before.total_revenue"), "day_status": status}
        )
        .drop("before")
    )


def _split_delivered_sales(
    table: Table, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``silver.sales`` of a delivery: those without a copy in it or in the table, and the rest."""
    key = silver.SALE_KEY
    cleaned = materialize_compact(silver.clean_sales(delivery))
    target = table.read(only=table.partitions_of(cleaned))
    duplicate_hashes = materialize_compact(
        find_duplicate_hashes([cleaned, target], key)
    )
    possible_duplicates, unique_rows = split_by_hashes(cleaned, duplicate_hashes, key)
    candidates = materialize_compact(
        silver.deduplicate_sales(possible_duplicates).select(*silver.SALES_COLUMNS)
    )
    return silver.flag_sales(unique_rows).select(*silver.SALES_COLUMNS), candidates


def _read_merge_candidates(
    batch: DataFrame, table: Table, key: Sequence[str]
) -> DataFrame:
    return find_candidate_matches(
        batch, table.read(only=table.partitions_of(batch)), key
    )


def _match_batch(
    batch: DataFrame,
    table: Table,
    key: Sequence[str],
    dedup_order: Column,
    action: Column,
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Build ``Merge.matches`` by joining the batch to the target table.

    ``action`` may reference ``wins`` and ``stored.<column>`` for any column in ``compare_cols``.
    The inner join avoids shuffling the table when the batch is small enough to broadcast.
    """
    candidates = _read_merge_candidates(batch, table, key)
    target = candidates.select(
        *key, dedup_order.alias("stored_order"), struct(*compare_cols).alias("stored")
    )
    joined = join_nulls_equal(batch, target, key, "inner")
    matches = joined.withColumn("wins", dedup_order < col("stored_order"))
    return materialize_compact(
        matches.select(*batch.columns, "wins", action.alias("merge_action"))
    )


def _write_merge(
    table: Table,
    candidates: DataFrame,
    matches: DataFrame,
    key: Sequence[str],
    unmatched_action: str,
    tags: Tags | None,
    new_rows: DataFrame | None = None,
) -> Merge:
    new_rows = candidates.limit(0) if new_rows is None else new_rows
    merge = Merge(
        table,
        table.version().number,
        new_rows,
        candidates,
        matches,
        key,
        unmatched_action,
    )
    updates = merge.replacing().drop("merge_action")
    affected_partitions = table.partitions_of(updates)
    retained = exclude_matching_keys(updates, table.read(only=affected_partitions), key)
    table.replace(
        affected_partitions, union_by_name([updates, merge.inserted()]), tags, retained
    )
    return merge
