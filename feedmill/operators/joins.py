"""Shared join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedmill.session import get_shuffle_partitions
from feedmill.storage.scratch import materialize

# Sampling rate (1 in N rows) for detecting skewed keys, and salt buckets per shuffle task.
SAMPLE_ONE_IN = 64
SALTS_PER_TASK = 4


def join_nulls_equal(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join."""
    renames = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in renames.items()]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    Null keys never match. Adaptive query execution (AQE) splits a skewed partition only when both
    sides come directly from a shuffle, which is not true of a table just aggregated by the join
    key. A null-safe condition changes the partitioning, forcing a separate shuffle of the table so
    that skew handling applies. A small enough table is still broadcast.
    """
    return join_nulls_equal(rows, table.dropna(subset=list(key)), key, how)


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    frequent_only: bool = False,
) -> DataFrame:
    """Left join to a table with few rows per key, salting the join key to avoid skew.

    Each key's rows are distributed across shuffle partitions by ``spread_by``, and the matching
    table rows are replicated only for the salts in use. The join is null-safe. ``rows`` is read
    twice and should be materialized.

    When most keys have few rows, this creates a replica for nearly every row. ``frequent_only``
    runs one extra job to salt each key in proportion to its frequency, with the same result.
    """
    if frequent_only:
        skewed_keys = broadcast(_find_skewed_keys(rows, key, spread_by))
        num_salts = coalesce("_salts", lit(1))
        row_salt = pmod(xxhash64(spread_by), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        salted, replicated = (
            join_nulls_equal(df, skewed_keys, key)
            .withColumn("_salt", salt)
            .drop("_salts")
            for df, salt in ((rows, row_salt), (table, explode(all_salts)))
        )
        return join_nulls_equal(salted, replicated, [*key, "_salt"]).drop("_salt")
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    replicated = join_nulls_equal(
        salted.select(*key, "_salt").distinct(), table, key, "inner"
    )
    return join_nulls_equal(salted, replicated, [*key, "_salt"]).drop("_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_skewed_keys(
    rows: DataFrame, key: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Return the skewed keys, with the number of salt buckets for each in ``_salts``.

    Frequencies are estimated from a sample, which affects partitioning but not the join result.
    """
    sample = rows.filter(pmod(F.hash(*key, spread_by), lit(SAMPLE_ONE_IN)) == 0)
    sample_size = broadcast(sample.agg(count("*").alias("_drawn")))
    num_salts = ceil(
        col("_rows") / col("_drawn") * SALTS_PER_TASK * get_shuffle_partitions(rows)
    )
    counts = sample.groupBy(*key).agg(count("*").alias("_rows")).crossJoin(sample_size)
    return materialize(
        counts.select(*key, num_salts.alias("_salts")).filter("_salts > 1")
    )
