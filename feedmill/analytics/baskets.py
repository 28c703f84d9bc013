"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, struct

from feedmill.functions.numbers import safe_divide
from feedmill.operators.itemsets import Baskets
from feedmill.operators.joins import look_up
from feedmill.plans.silver import filter_purchases

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 10_000)


def build_baskets(sales: DataFrame) -> Baskets:
    basket_key = struct("customer_id", "store_id", "sale_date")
    store_purchases = filter_purchases(sales).dropna(subset="store_id")
    return Baskets(
        store_purchases.select(
            basket_key.alias("basket"), col("product_id").alias("item")
        )
    )


def find_frequent_pairs(sales: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return product pairs that appear in at least ``min_baskets`` baskets, with their lift."""
    baskets = build_baskets(sales)
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        item_counts = baskets.item_counts().toDF(f"product_{side}", f"baskets_{side}")
        pairs = look_up(pairs, item_counts, [f"product_{side}"])
    confidence = safe_divide(col("pair_baskets"), col("baskets_a"))
    return pairs.withColumn(
        "lift", confidence * safe_divide(lit(baskets.count), col("baskets_b"))
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return itemsets of any size that meet both ``min_baskets`` and ``min_support``."""
    baskets = build_baskets(sales)
    threshold = max(min_baskets, math.ceil(min_support * baskets.count))
    return baskets.frequent_sets(threshold).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide(col("baskets"), lit(baskets.count)).alias("support"),
    )
