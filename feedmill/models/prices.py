"""Impute missing unit prices in sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, trunc, when

from feedmill.operators.joins import look_up
from feedmill.operators.medians import exact_medians
from feedmill.plans.silver import SALE_KEY
from feedmill.storage.scratch import materialize

# Minimum number of prices required to use a quarterly median instead of the product's overall one.
MIN_QUARTER_PRICES = 5

# Fallback levels and their grouping keys, most specific first.
LEVELS = {
    "quarter": ["product_id", "quarter"],
    "product": ["product_id"],
    "overall": [],
}


def estimate_prices(sales: DataFrame, cutoff: date, test_end: date) -> DataFrame:
    """Impute an ``estimated_price`` for unpriced Silver sales, using prices before ``cutoff``.

    The estimate is the product's median price in the quarter of the sale, falling back to its
    all-time median and then the global median. Medians track list price increases but are robust
    to promotions and misplaced decimal points. Priced sales from the cutoff through ``test_end``
    are also estimated as a holdout set, with ``row_role`` "test" instead of "missing".
    """
    price = col("unit_price")
    sale_date = col("sale_date")
    capped_date = when(sale_date >= cutoff, lit(cutoff - timedelta(1))).otherwise(
        sale_date
    )
    lines = sales.select(*SALE_KEY, trunc(capped_date, "quarter").alias("quarter"))
    medians = materialize(
        _median_prices_by_level(lines.filter((price > 0) & (sale_date < cutoff)))
    )
    is_test = (price > 0) & sale_date.between(cutoff, test_end)
    role = when(price.isNull(), "missing").when(is_test, "test")
    targets = lines.withColumn("row_role", role).dropna(subset="row_role")
    for level, key in LEVELS.items():
        level_medians = medians.filter(col("level") == level).select(*key, "median")
        targets = (
            look_up(targets, level_medians, key)
            if key
            else targets.withColumn("median", level_medians.scalar())
        )
        targets = targets.withColumnRenamed("median", f"{level}_median")
    estimate = coalesce(*(f"{level}_median" for level in LEVELS)).cast("double")
    return targets.select(*SALE_KEY, "row_role", estimate.alias("estimated_price"))


def _median_prices_by_level(priced_sales: DataFrame) -> DataFrame:
    """Compute the medians for all levels in one pass. Columns outside a level's key are null."""
    key_columns = LEVELS["quarter"]
    grouping_sets = (
        struct(
            lit(level).alias("level"),
            *(when(lit(name in key), col(name)).alias(name) for name in key_columns),
        )
        for level, key in LEVELS.items()
    )
    exploded = priced_sales.select("unit_price", inline(array(*grouping_sets)))
    return exact_medians(exploded, ["level", *key_columns], "unit_price").filter(
        (col("level") != "quarter") | (col("observations") >= MIN_QUARTER_PRICES)
    )
