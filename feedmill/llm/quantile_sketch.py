"""Mergeable quantile sketches with a relative error bound, stored as rows of bucket counts.

Bucket bounds grow by a constant factor (Masson et al., "DDSketch", 2019). A sketch has a few
hundred rows regardless of input size. Merging sums the counts, so the result is independent of
input order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values per key and ``bucket``. Zero maps to the null bucket; nulls are skipped."""
    bucket = ceil(log(value_col) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained or separately built sketches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and each named quantile per key, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    bucket_value = coalesce(
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1), lit(0.0)
    )
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    estimates = (
        F.min(when(col("share") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    with_cdf = sketches.withColumn("share", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
