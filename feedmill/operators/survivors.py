"""Deduplicate to one row per key using a total ordering.

Uses an aggregation rather than a window, so map-side partial aggregation shuffles only one row
per task even for a key with millions of duplicates. The ordering is a struct, and the row with
the smallest value is kept; a plain column inside it sorts ascending with nulls first.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, min_by, pmod, struct, unix_date, xxhash64

from feedmill.functions.dates import timestamp_ntz_literal
from feedmill.functions.numbers import null_as_zero

KEY_HASH_COLUMN = "_key_hash"
HASHES_PER_DAY = 2**16


def smallest_first(name: str) -> Column:
    """Return an ascending, nulls-last sort key."""
    return _nulls_last(col(name)).alias(name)


def latest_first(name: str) -> Column:
    """Return a descending, nulls-last sort key for a date or timestamp column."""
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - col(name).cast("timestamp_ntz")
    return _nulls_last(age).alias(name)


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the first row by ``order`` for each key, treating nulls in the key as equal."""
    payload = struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(min_by(payload, order).alias("_first"))
    return deduplicated.select(*key, "_first.*").select(df.columns)


def group_by_wide_key(df: DataFrame, key: Sequence[str], date_col: str) -> GroupedData:
    """Group by the key, prefixed with a numeric ``_key_hash`` of its ``date_col`` and its hash.

    Aggregating strings or structs makes Spark sort by the key, which is fast only when the first
    eight bytes distinguish rows. IDs such as "PRD-1000494" share a prefix; hashes do not. The date
    comes first because a day's rows share source files and load times, and compress well together.
    """
    epoch_days = null_as_zero(unix_date(date_col)).cast("bigint")
    sort_prefix = epoch_days * HASHES_PER_DAY + pmod(
        xxhash64(*key), lit(HASHES_PER_DAY)
    )
    return df.withColumn(KEY_HASH_COLUMN, sort_prefix).groupBy(KEY_HASH_COLUMN, *key)


def _nulls_last(value: Column) -> Column:
    return struct(value.isNull().alias("missing"), value.alias("value"))
