"""Global running totals and ranks that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from feedmill.functions.numbers import AMOUNT_TYPE, null_as_zero
from feedmill.operators.joins import join_nulls_equal
from feedmill.storage.scratch import materialize


class Ranking(NamedTuple):
    """An ascending, nulls-last ranking by a number with up to two decimals, optionally grouped."""

    value: Column
    group: Column | None = None


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's inclusive running total ``<name>`` and group total ``<name>_overall``.

    Rows are range-partitioned by the sort order. Each partition is summed in its own task and
    offset by the subtotals of the preceding partitions. Only those subtotals, one row per range,
    are gathered in a single task. The partitions are materialized because their bounds come from
    sampling. Tied rows share a partition and a total, so pre-aggregate large ties to one row.
    """
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_key = [*within, "_range"]
    subtotals = partitioned.groupBy(range_key).agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *range_key,
        *(
            null_as_zero(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in amounts),
    )
    range_window = Window.partitionBy(range_key).orderBy(*order)
    totals = {
        name: col(name) + F.sum(value).over(range_window)
        for name, value in amounts.items()
    }
    return (
        join_nulls_equal(partitioned, offsets, range_key, "inner")
        .withColumns(totals)
        .drop("_range")
    )


def count_preceding_rows(df: DataFrame, rankings: Mapping[str, Ranking]) -> DataFrame:
    """Add a column named after each ranking with the number of strictly preceding rows.

    All rankings share one histogram, so even a heavily skewed value takes up only one row.
    ``df`` is read twice and should be materialized.
    """
    rank_keys = {
        name: struct(
            lit(name).alias("ranking"),
            lit(ranking.group).cast("string").alias("group"),
            ranking.value.cast(AMOUNT_TYPE).alias("value"),
        )
        for name, ranking in rankings.items()
    }
    rank_values = df.select(inline(array(*rank_keys.values())))
    cumulative = add_running_totals(
        rank_values.groupBy("ranking", "group", "value").count(),
        order=[asc_nulls_last("value")],
        amounts={"reached": col("count")},
        within=["ranking", "group"],
    )
    for name, rank_key in rank_keys.items():
        preceding_counts = cumulative.filter(col("ranking") == name).select(
            col("group").alias("_group"),
            col("value").alias("_value"),
            (col("reached") - col("count")).alias(name),
        )
        keyed = df.withColumns(
            {"_group": rank_key["group"], "_value": rank_key["value"]}
        )
        df = join_nulls_equal(keyed, preceding_counts, ["_group", "_value"]).drop(
            "_group", "_value"
        )
    return df
