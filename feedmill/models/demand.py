"""Forecast unit demand per product for the next four weeks.

The forecast is the expected purchase line count times the product's typical quantity. The line
count is an exponentially weighted mean over all periods since the product's first sale, with one
decay factor fitted across all products. Periods are numbered backwards: period 1 ends at the
cutoff, and period 0 is the forecast period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    percentile,
    sequence,
    sort_array,
    struct,
    when,
)

from feedmill.functions.numbers import null_as_zero
from feedmill.plans.silver import filter_purchases
from feedmill.storage.scratch import materialize

PERIOD_DAYS = 28
TRAINING_PERIODS = 4

# Candidate decay factors, from 0 (latest period only) to 1 (unweighted mean).
DECAYS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]

# A line with this multiple of the product's median quantity gets half weight in the robust mean.
OUTLIER_RATIO = 30


def forecast_demand(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual units per product for the period starting at ``cutoff``."""
    period = ceil(datediff(lit(cutoff), "sale_date") / PERIOD_DAYS).alias("period")
    line_counts = materialize(
        filter_purchases(sales).groupBy("product_id", period, "quantity").count()
    )
    series = materialize(_build_demand_series(line_counts))
    expected_lines = _forecast_line_count(
        decay=lit(_select_best_decay(series)), target=lit(0)
    )
    return series.join(
        _robust_mean_quantities(line_counts.filter("period > 0")), "product_id"
    ).select(
        "product_id",
        "previous_units",
        "actual_units",
        (expected_lines * col("usual_quantity")).alias("forecast_units"),
    )


def _build_demand_series(line_counts: DataFrame) -> DataFrame:
    """Build a ``history`` of line counts per period for each product sold before the cutoff."""

    def sum_period_units(period: int) -> Column:
        return null_as_zero(F.sum(when(col("period") == period, col("units"))))

    units = F.sum(col("count") * col("quantity")).alias("units")
    return (
        line_counts.groupBy("product_id", "period")
        .agg(F.sum("count").alias("lines"), units)
        .groupBy("product_id")
        .agg(
            F.max("period").alias("first_period"),
            sort_array(collect_list(struct("period", "lines"))).alias("history"),
            sum_period_units(1).alias("previous_units"),
            sum_period_units(0).alias("actual_units"),
        )
        .filter(col("first_period") > 0)
    )


def _robust_mean_quantities(line_counts: DataFrame) -> DataFrame:
    """Compute the mean quantity per product, downweighting outliers far above the median.

    A barcode scanned into the quantity field thus counts as one ordinary line, while a product
    that is always sold in bulk keeps its high mean.
    """
    quantity = col("quantity")
    count = col("count")
    log_median = percentile(log(quantity), 0.5, count).alias("mid")
    medians = line_counts.groupBy("product_id").agg(log_median)
    weight = count / (1 + (quantity / exp("mid") / OUTLIER_RATIO) ** 4)
    weighted_mean = (F.sum(weight * quantity) / F.sum(weight)).alias("usual_quantity")
    return (
        line_counts.join(medians, "product_id").groupBy("product_id").agg(weighted_mean)
    )


def _select_best_decay(series: DataFrame) -> float:
    """Select the decay factor with the lowest backtest error over the latest periods.

    Errors are pooled across products because a single product's sales are too sparse to estimate
    how much weight a recent spike should get.
    """
    target, decay = col("target"), col("decay")
    error = F.abs(
        _forecast_line_count(decay, target)
        - null_as_zero(map_from_entries("history")[target])
    )
    errors = (
        series.withColumn("target", explode(sequence(lit(1), lit(TRAINING_PERIODS))))
        .filter(col("first_period") > target)
        .withColumn("decay", explode(lit(DECAYS)))
        .groupBy(decay)
        .agg(F.sum(error.cast("decimal(28,6)")).alias("error"))
    )
    best = errors.orderBy("error", decay.desc()).first()
    return best["decay"] if best else DECAYS[-1]


def _forecast_line_count(decay: Column, target: Column) -> Column:
    """Return the exponentially weighted mean line count of a product's periods before ``target``."""
    prior_history = F.filter("history", lambda entry: entry.period > target)
    weighted_sum = aggregate(
        prior_history,
        lit(0.0),
        lambda acc, entry: acc + entry.lines * F.pow(decay, entry.period - target - 1),
    )
    num_periods = col("first_period") - target
    return weighted_sum / when(decay == 1, num_periods).otherwise(
        (1 - F.pow(decay, num_periods)) / (1 - decay)
    )
