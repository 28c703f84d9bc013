"""Approximate aggregations that use bounded-size sketches to avoid shuffling every ID."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.text import product_code

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the count error is at most 0.022% of the total row count.
MAX_TRACKED_PRODUCTS = 10_000

# Per-task sketches are merged into this many groups first, so no single task receives them all.
MERGE_GROUPS = 64


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of customer and product IDs."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first because sketches skip empty strings, which are valid IDs here.
        hashed_id = when(isnotnull(col_name), xxhash64(col_name))
        return hll_sketch_agg(hashed_id, HLL_REGISTER_BITS)

    return sales.groupBy("sale_date").agg(
        count("*").alias("sale_rows"),
        build_hll_sketch("customer_id").alias("customers"),
        build_hll_sketch("product_id").alias("products"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per day, month and overall from daily sketches."""
    period_starts = {
        "day": col("sale_date"),
        "month": truncate_to_month("sale_date"),
        "all": lit(None),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
            hll_sketch_estimate(hll_union_agg("products")).alias(
                "unique_products_sold"
            ),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of line revenue per month.

    The sketch stores doubles, so a second pass maps each estimate to an exact amount observed in
    that month. ``sales`` is scanned twice and should be materialized.
    """
    revenue = col("line_revenue")
    lines = sales.select(
        truncate_to_month("sale_date").alias("sale_month"), revenue
    ).dropna()
    probabilities = list(QUANTILES.values())
    estimates = percentile_approx(
        revenue.cast("double"), probabilities, QUANTILE_ACCURACY
    )
    monthly_estimates = lines.groupBy("sale_month").agg(estimates.alias("estimates"))
    exact_amounts = (
        F.min(when(revenue.cast("double") == col("estimates")[index], revenue)).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    )
    # Safe to broadcast: the supported date range has fewer than 120,000 months.
    joined = lines.join(broadcast(monthly_estimates), "sale_month")
    return joined.groupBy("sale_month").agg(
        count("*").alias("sale_rows"), *exact_amounts
    )


def find_heavy_hitter_products(
    raw_sales: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find products estimated to appear in at least ``min_share`` of Bronze rows, in one pass."""
    product_ids = raw_sales.dropna(subset="product_id").select(
        product_code("product_id").alias("product_id"),
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    max_items_tracked = lit(MAX_TRACKED_PRODUCTS)
    top_k = lit(math.ceil(2 / min_share))
    partial_sketches = product_ids.groupBy("merge_group").agg(
        call_function(
            "approx_top_k_accumulate", col("product_id"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("total_rows"),
    )
    # Without a grouping key, an empty partition would emit an empty sketch that cannot be merged.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    top_products = call_function("approx_top_k_estimate", col("sketch"), top_k)
    estimates = merged_sketch.select(
        inline(top_products).alias("product_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(col("estimated_rows") >= min_share * col("total_rows"))
