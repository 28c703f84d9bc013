"""Exact medians for columns with many repeated values, such as prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedmill.operators.ranking import add_running_totals


def exact_medians(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and count (``observations``) of the non-null values for each key.

    Uses a range-partitioned cumulative histogram, so no single task receives all of a key's
    values. For an even number of values, the median is the mean of the middle two.
    """
    histogram = df.dropna(subset=value_col).groupBy(*key, value_col).count()
    cumulative = add_running_totals(
        histogram, [col(value_col)], {"reached": col("count")}, within=key
    )
    lower = F.min(when(2 * col("reached") >= col("reached_overall"), col(value_col)))
    upper = F.min(when(2 * col("reached") > col("reached_overall"), col(value_col)))
    return cumulative.groupBy(*key).agg(
        ((lower + upper) / 2).alias("median"), F.sum("count").alias("observations")
    )
