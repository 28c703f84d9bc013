"""Consistency checks for rows that pass cleaning but conflict with each other or other feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from feedmill.functions.text import normalize_id
from feedmill.operators.joins import look_up, union_by_name
from feedmill.operators.medians import exact_medians
from feedmill.plans.silver import SALE_KEY
from feedmill.storage.scratch import materialize


def sale_id_conflicts(sales: DataFrame) -> DataFrame:
    """Find IDs shared by multiple Silver sales, which may be a sale and its correction."""

    def name_if_differs(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        sales.dropna(subset="sale_id")
        .groupBy("sale_id")
        .agg(
            count("*").alias("versions"),
            count_if("is_valid_record").alias("valid_versions"),
            concat_ws(",", *map(name_if_differs, sorted(SALE_KEY))).alias(
                "differing_columns"
            ),
            F.sum("line_revenue").alias("counted_revenue"),
        )
        .filter(col("versions") > 1)
    )


def stock_report_conflicts(reports: DataFrame) -> DataFrame:
    """Find products and dates whose cleaned reports disagree on stock quantity or unit cost."""
    group_keys = ["product_id", "last_updated"]
    return (
        reports.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            count("*").alias("reports"),
            F.min("stock_qty").alias("min_stock_qty"),
            F.max("stock_qty").alias("max_stock_qty"),
            F.min("unit_cost").alias("min_unit_cost"),
            F.max("unit_cost").alias("max_unit_cost"),
        )
        .filter("min_stock_qty < max_stock_qty OR min_unit_cost < max_unit_cost")
    )


def orphan_keys(
    sales: DataFrame, inventory: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find orphan foreign keys in valid sales, with their revenue and a likely match.

    The likely match is a known ID that differs only in case, whitespace or punctuation.
    """

    def key_struct(entity: str) -> Column:
        return struct(
            lit(entity).alias("key_type"), col(f"{entity}_id").alias("key_value")
        )

    dimensions = {"product": inventory, "customer": customers}
    join_keys = ["key_type", "key_value"]
    known_keys = union_by_name(
        df.select(inline(array(key_struct(entity))))
        for entity, df in dimensions.items()
    )
    known_keys = known_keys.distinct()
    foreign_keys = sales.select(
        "line_revenue", inline(array(*map(key_struct, dimensions)))
    )
    orphans = (
        foreign_keys.groupBy(join_keys)
        .agg(count("*").alias("sale_rows"), F.sum("line_revenue").alias("revenue"))
        .join(known_keys.withColumn("is_known", lit(True)), join_keys, "left")
        .filter(isnull("is_known"))
        .withColumn("loose", normalize_id("key_value"))
    )
    by_normalized_id = known_keys.groupBy(
        "key_type", normalize_id("key_value").alias("loose")
    )
    matches = by_normalized_id.agg(F.min("key_value").alias("likely_match"))
    return look_up(orphans, matches, ["key_type", "loose"]).drop("loose", "is_known")


def price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Find valid sales priced above ``median * factor`` or below ``median / factor`` per product."""
    price = col("unit_price")
    median = col("median")
    medians = materialize(
        exact_medians(sales, ["product_id"], "unit_price").filter(median > 0)
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        look_up(sales, medians, ["product_id"], "inner")
        .select(
            "sale_id",
            *SALE_KEY,
            median.cast("double").alias("median_price"),
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )
