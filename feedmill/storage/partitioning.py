"""Table partitioning helpers that limit rewrites to the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.operators.joins import join_nulls_equal
from feedmill.storage.scratch import materialize
from feedmill.storage.table import Table, Tags

# Increase this to avoid small files when daily row counts are low.
DAYS_PER_PARTITION_SETTING = "spark.feedmill.daysPerPartition"


def day_partition_expr(spark: SparkSession, column: str) -> str:
    """Build a date partition expression; nulls and dates outside 2000-2099 map to ``other``."""
    days = int(spark.conf.get(DAYS_PER_PARTITION_SETTING, "1"))
    start_date = f"string({column} - pmod(unix_date({column}), {days}))"
    return f"if(year({column}) BETWEEN 2000 AND 2099, {start_date}, 'other')"


def hash_bucket_expr(spark: SparkSession, key_cols: Sequence[str]) -> str:
    """Build a hash bucket expression for the key, with one bucket per currently available core."""
    return f"pmod(xxhash64({', '.join(key_cols)}), {spark.sparkContext.defaultParallelism})"


def lookup_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the stored rows with a null-safe match in ``keys_df``, reading only their buckets."""
    pruned_df = table.read(only=table.partitions_of(keys_df))
    return join_nulls_equal(pruned_df, keys_df.distinct(), keys_df.columns, "semi")


def upsert(
    table: Table,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    delete_if: Column | None = None,
    tags: Tags | None = None,
) -> None:
    """Insert, update or delete one row per key, using null-safe key matching.

    The table must be partitioned by its key. Only the affected partitions are rewritten.
    """
    updates_df = materialize(updates_df)
    partitions = table.partitions_of(updates_df)
    unchanged_df = join_nulls_equal(
        table.read(only=partitions), updates_df.select(*key_cols), key_cols, "anti"
    )
    is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
    table.replace(
        partitions, unchanged_df.unionByName(updates_df.filter(~is_deleted)), tags
    )
