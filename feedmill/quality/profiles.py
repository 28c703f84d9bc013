"""Data profiling of the raw vendor feeds, before cleaning drops any rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    trim,
    when,
)

from feedmill.functions.csv import field_value
from feedmill.functions.dates import ISO_DATE, detect_date_pattern, parse_date
from feedmill.functions.numbers import (
    DECIMAL_REGEX,
    INTEGER_REGEX,
    matches_regex,
    null_as_zero,
)
from feedmill.functions.text import vendor_of
from feedmill.plans.silver import checked_values
from feedmill.sources.feeds import (
    CUSTOMERS,
    INGESTED_AT,
    INVENTORY,
    SALES,
    SOURCE_FILE,
    Feed,
)
from feedmill.sources.landing import LandedFiles

# Per feed, the number of rows to preview and the columns prone to quality issues.
PREVIEWS = {
    SALES: (15, ("sale_id", "product_id", "sale_date", "unit_price", "customer_id")),
    INVENTORY: (20, ("product_id", "product_name", "category", "supplier")),
    CUSTOMERS: (20, ("customer_id", "full_name", "email", "phone")),
}

# One bit flag per candidate type, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def preview(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return a few raw rows of a feed's error-prone columns without a full table scan."""
    row_count, columns = PREVIEWS[feed]
    row_no = row_number().over(Window.orderBy(*columns))
    limited = raw.select(*columns).limit(row_count)
    collected = raw.sparkSession.createDataFrame(limited.toArrow(), limited.schema)
    return collected.select(
        lit(feed.name).alias("feed"), row_no.alias("row_no"), *columns
    )


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length of each vendor column.

    All statistics are derived from value counts computed in a single scan.
    """
    unpivoted = raw.unpivot([], list(feed.columns), "column_name", "value")
    value, row_count = col("value"), col("count")
    column_stats = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(when(trim(value) == "", row_count)).alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    all_columns = raw.sparkSession.range(0, 1, numPartitions=1).select(
        lit(feed.table).alias("table_name"),
        explode(lit(list(feed.columns))).alias("column_name"),
    )
    return (
        all_columns.join(column_stats, "column_name", "left")
        .select("table_name", *column_stats.columns)
        .fillna(0, ["total_rows", "null_rows", "blank_rows", "distinct_values"])
    )


def inferred_types(landed: LandedFiles) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column in each file.

    Corrupt records are excluded because their fields may be misaligned. The part files of a
    delivery are treated as one file.
    """
    join_keys = ["file_id", "index"]
    well_formed = landed.records().filter("NOT is_corrupt")
    exploded = well_formed.select(
        "file_id", posexplode("fields").alias("index", "field")
    )
    value = col("value")
    file_type_masks = (
        exploded.withColumn("value", field_value(col("field")))
        .groupBy(join_keys)
        .agg(
            bit_and(_compatible_type_mask(value)).alias("fits"),
            count(value).alias("value_count"),
        )
    )
    header_columns = landed.headers.select(
        "file_id", "file_name", posexplode("header").alias("index", "column_name")
    )
    compatible_types = (
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    )
    delivery_type_masks = (
        header_columns.join(file_type_masks, join_keys, "left")
        .groupBy("file_name", "index", "column_name")
        .agg(bit_and("fits").alias("fits"), F.sum("value_count").alias("value_count"))
    )
    return delivery_type_masks.select(
        lit(landed.feed.name).alias("feed"),
        "file_name",
        (col("index") + 1).alias("column_position"),
        "column_name",
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        null_as_zero("value_count").alias("value_count"),
    )


def date_formats(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count each vendor's dates by format, including "missing" and "unparsed" dates.

    Rows are pre-aggregated by date string, so each distinct string is parsed once per vendor.
    """
    raw_date = col(feed.date_column)
    date_counts = raw.groupBy(vendor_of(SOURCE_FILE).alias("vendor"), raw_date).count()
    fallback = when(raw_date.isNull(), "missing").otherwise("unparsed")
    parsed = date_counts.withColumns(
        {
            "feed": lit(feed.name),
            "date_pattern": coalesce(
                detect_date_pattern(raw_date, feed.date_patterns), fallback
            ),
            "day": parse_date(raw_date, feed.date_patterns),
        }
    )
    return parsed.groupBy("feed", "vendor", "date_pattern").agg(
        F.sum("count").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def rejected_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """List the values that cleaning nulls out, with row counts and first and last seen times."""
    rejected = raw.select(
        INGESTED_AT,
        *(
            when(cleaned.isNull(), col(name)).alias(name)
            for name, cleaned in checked_values(feed).items()
        ),
    )
    value_structs = [
        struct(lit(name).alias("column_name"), col(name).alias("raw_value"))
        for name in rejected.drop(INGESTED_AT).columns
    ]
    return (
        rejected.select(INGESTED_AT, inline(array(*value_structs)))
        .dropna(subset="raw_value")
        .groupBy(lit(feed.table).alias("table_name"), "column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            F.min(INGESTED_AT).alias("first_seen"),
            F.max(INGESTED_AT).alias("last_seen"),
        )
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return the ``TYPE_BITS`` mask of an untrimmed value's compatible types, or null if null."""

    def type_bit(name: str, is_compatible: Column) -> Column:
        return when(is_compatible, TYPE_BITS[name]).otherwise(0)

    integer_bits = sum(
        type_bit(name, value.try_cast(name).isNotNull()) for name in ("int", "bigint")
    )
    return (
        when(matches_regex(value, INTEGER_REGEX), integer_bits + TYPE_BITS["double"])
        .when(matches_regex(value, DECIMAL_REGEX), TYPE_BITS["double"])
        .when(
            value.isNotNull(),
            type_bit("date", parse_date(value, [ISO_DATE]).isNotNull()),
        )
    )
