"""Predict which customers will churn in the next quarter."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    least,
    lit,
    log1p,
    struct,
    when,
)

from feedmill.storage.scratch import materialize

QUARTER_DAYS = 91

# Lookback windows for visit counts. All features are capped at the longest window so that they
# are comparable between the training cutoff and the scoring cutoff.
LOOKBACK_DAYS = (28, 91, 182, 364)

# Fallback probability when there is no earlier quarter to train on.
DEFAULT_CHURN_PROBABILITY = 0.5


def predict_churn(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int = QUARTER_DAYS,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Predict each existing customer's churn probability over ``horizon_days`` from ``cutoff``.

    Churn means making no purchase in that period. A logistic regression is trained one horizon
    earlier, so all its labels are known by the cutoff. ``churned`` holds the actual outcome for
    model evaluation.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    visits = sales.select("customer_id", "sale_date").distinct()
    customers = materialize(
        visits.groupBy("customer_id").agg(
            _aggregate_features_and_label(
                training_cutoff, horizon_days, lookback_days
            ).alias("earlier"),
            _aggregate_features_and_label(cutoff, horizon_days, lookback_days).alias(
                "current"
            ),
        )
    )
    training, scored = (
        customers.select("customer_id", f"{snapshot}.*")
        .dropna(subset="last_purchase")
        .withColumn("features", array_to_vector("features"))
        for snapshot in ("earlier", "current")
    )
    probability = lit(DEFAULT_CHURN_PROBABILITY)
    if not training.isEmpty():
        labelled = training.withColumn("label", col("churned").cast("double"))
        model = LogisticRegression(family="binomial", regParam=0.001).fit(labelled)
        scored = model.transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select(
        "customer_id",
        "last_purchase",
        "churned",
        probability.alias("churn_probability"),
    )


def _aggregate_features_and_label(
    cutoff: date, horizon_days: int, lookback_days: Sequence[int]
) -> Column:
    """Aggregate a customer's visits into pre-cutoff features and a churn label for the horizon."""
    days_before = datediff(lit(cutoff), "sale_date")
    visit_age = when(days_before > 0, days_before)
    max_lookback = lit(max(lookback_days))
    features = [
        least(F.min(visit_age), max_lookback),
        least(F.max(visit_age), max_lookback),
        *(count_if(visit_age <= window_days) for window_days in lookback_days),
    ]
    return struct(
        date_sub(lit(cutoff), F.min(visit_age)).alias("last_purchase"),
        array(*map(log1p, features)).alias("features"),
        (~bool_or(days_before.between(1 - horizon_days, 0))).alias("churned"),
    )
