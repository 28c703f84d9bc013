"""Detect sales files that deviate from their vendor's baseline.

Each file is scored on several signals: row count, price level, null rates and the share of each
date format. Each signal is first scaled by its sampling error, so that one null in a two-row file
carries little weight, and then by the typical variation across the vendor's files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
)

from feedmill.functions.dates import detect_date_pattern
from feedmill.functions.numbers import safe_divide
from feedmill.functions.projection import evaluate_once
from feedmill.functions.text import vendor_of
from feedmill.operators.joins import look_up
from feedmill.plans.silver import checked_values
from feedmill.sources.feeds import INGESTED_AT, SALES, SOURCE_FILE
from feedmill.storage.scratch import materialize

# Maps each signal to the cleaned column whose nulls it counts.
MISSING_SIGNALS = {
    "missing_customer": "customer_id",
    "missing_quantity": "quantity",
    "missing_price": "unit_price",
    "missing_date": "date_pattern",
}
FORMAT_SIGNALS = {f"dates as {pattern}": pattern for pattern in SALES.date_patterns}
SHARE_SIGNALS = [*MISSING_SIGNALS, *FORMAT_SIGNALS]

# A missing customer ID affects every line of a visit, so this many lines count as one observation.
LINES_PER_VISIT = 3

# Minimum relative standard deviation assumed for a vendor's file sizes and price levels.
SIZE_TOLERANCE = 0.25
PRICE_TOLERANCE = 0.01

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def score_deliveries(raw: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one row per Bronze sales file, with an ``anomaly_score`` in standard deviations.

    The score comes from the file's highest-scoring signal, ``main_signal``, and ``is_anomalous``
    is set when it exceeds ``threshold``. Share signals are one-sided: only increases are flagged.
    """
    file_metrics = materialize(_compute_file_metrics(raw))
    z_scores = _compute_z_scores(file_metrics)
    quartiles = percentile_approx("surprise", [0.25, 0.5, 0.75])
    baselines = z_scores.groupBy("vendor", "signal").agg(
        quartiles[1].alias("usual"),
        greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(1.0)).alias(
            "variation"
        ),
    )
    deviation = (col("surprise") - col("usual")) / col("variation")
    score = when(col("signal").isin(SHARE_SIGNALS), deviation).otherwise(
        F.abs(deviation)
    )
    top_signal = F.max(
        struct(score.alias("anomaly_score"), col("signal").alias("main_signal"))
    )
    scored = look_up(z_scores, baselines, ["vendor", "signal"])
    file_scores = scored.groupBy("source_file").agg(top_signal.alias("top"))
    row_count = col("total_rows")
    return file_metrics.join(file_scores, "source_file").select(
        "source_file",
        "vendor",
        "loaded_at",
        row_count,
        *(
            safe_divide(col(name), row_count).alias(f"{name}_share")
            for name in MISSING_SIGNALS
        ),
        exp(safe_divide(col("log_price"), col("priced_rows"))).alias("typical_price"),
        "top.*",
        (col("top.anomaly_score") > threshold).alias("is_anomalous"),
    )


def _compute_file_metrics(raw: DataFrame) -> DataFrame:
    values = checked_values(SALES)
    typed_columns = evaluate_once(
        quantity=values["quantity"],
        unit_price=values["unit_price"],
        date_pattern=detect_date_pattern(col(SALES.date_column), SALES.date_patterns),
    )
    parsed = raw.select(SOURCE_FILE, INGESTED_AT, "customer_id", typed_columns)
    log_price = log(col("unit_price").cast("double"))
    file_metrics = parsed.groupBy(col(SOURCE_FILE).alias("source_file")).agg(
        F.min(INGESTED_AT).alias("loaded_at"),
        count("*").alias("total_rows"),
        count(log_price).alias("priced_rows"),
        F.sum(log_price).alias("log_price"),
        F.sum(log_price * log_price).alias("log_price_squared"),
        *(
            count_if(isnull(column)).alias(name)
            for name, column in MISSING_SIGNALS.items()
        ),
        *(
            count_if(col("date_pattern") == pattern).alias(name)
            for name, pattern in FORMAT_SIGNALS.items()
        ),
    )
    return file_metrics.withColumn("vendor", vendor_of("source_file"))


def _compute_z_scores(file_metrics: DataFrame) -> DataFrame:
    """Compute a z-score against the vendor's mean for each file and ``signal``."""
    row_count = col("total_rows")
    priced_count = col("priced_rows")
    mean_log_price = safe_divide(F.sum("log_price"), F.sum(priced_count))
    rates = (
        safe_divide(F.sum(name), F.sum(row_count)).alias(name) for name in SHARE_SIGNALS
    )
    vendor_stats = file_metrics.groupBy("vendor").agg(
        mean_log_price.alias("mean_price"),
        (
            safe_divide(F.sum("log_price_squared"), F.sum(priced_count))
            - mean_log_price**2
        ).alias("price_variance"),
        struct(*rates).alias("rates"),
    )

    def share_z_score(name: str) -> Column:
        lines_per_trial = LINES_PER_VISIT if name == "missing_customer" else 1
        return _binomial_z(
            col(name) / lines_per_trial, row_count / lines_per_trial, col("rates")[name]
        ).alias(name)

    price_deviation = safe_divide(col("log_price"), priced_count) - col("mean_price")
    price_std_error = sqrt(
        safe_divide(col("price_variance"), priced_count) + PRICE_TOLERANCE**2
    )
    wide = look_up(file_metrics, vendor_stats, ["vendor"]).select(
        "source_file",
        "vendor",
        (log(row_count) / SIZE_TOLERANCE).alias("size"),
        (price_deviation / price_std_error).alias("price_level"),
        *map(share_z_score, SHARE_SIGNALS),
    )
    return wide.unpivot(["source_file", "vendor"], None, "signal", "surprise").dropna()


def _binomial_z(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the signed square root of the binomial deviance, a z-score suited to small samples."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(safe_divide(observed, expected))
        ).otherwise(0.0)

    deviance = 2 * (
        deviance_term(successes, trials * rate)
        + deviance_term(trials - successes, trials * (1 - rate))
    )
    return signum(successes - trials * rate) * sqrt(F.abs(deviance))
