"""Audits and reconciliation of sales rows from Bronze to Gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    struct,
    to_date,
    to_json,
    when,
    xxhash64,
)

from feedmill.functions.dates import truncate_to_month
from feedmill.functions.numbers import AMOUNT_TYPE, null_as_zero, safe_divide
from feedmill.functions.text import vendor_of
from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.operators.survivors import group_by_wide_key
from feedmill.plans import silver
from feedmill.plans.silver import SALE_KEY
from feedmill.session import scale_shuffle_partitions
from feedmill.sources.feeds import INGESTED_AT, SALES, SOURCE_FILE
from feedmill.storage.scratch import (
    materialize,
    materialize_compact,
    scale_report_shuffle,
)

# A sale is on time if it is ingested by the next day.
ON_TIME_DAYS = 1


def exclusion_audit(raw: DataFrame) -> DataFrame:
    """Label each Bronze row "included", "invalid" or "duplicate" and flag its missing values.

    Row IDs are materialized so that exactly one of several identical rows is kept. Only sales that
    have duplicates are joined back to their source rows.
    """
    cleaned = silver.clean_sales(raw).withColumn("row", monotonically_increasing_id())
    cleaned = materialize_compact(cleaned)
    kept_record = F.min(struct(silver.sale_dedup_order().alias("details"), "row"))
    duplicate_groups = (
        group_by_wide_key(cleaned, SALE_KEY, "sale_date")
        .agg(kept_record.alias("kept"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(*SALE_KEY, "kept.row", "kept.details.sale_id")
        .toDF(*SALE_KEY, "kept_row", "kept_id")
    )
    duplicate_groups = materialize(scale_shuffle_partitions(duplicate_groups, cleaned))
    is_duplicate = col("row") != col("kept_row")
    outcome = when(is_duplicate, "duplicate").when(col("is_valid_record"), "included")
    return silver.flag_sales(
        join_nulls_equal(cleaned, duplicate_groups, SALE_KEY)
    ).select(
        "sale_id",
        SOURCE_FILE,
        outcome.otherwise("invalid").alias("outcome"),
        when(is_duplicate, col("kept_id"))
        .otherwise(col("sale_id"))
        .alias("kept_sale_id"),
        col("has_null_customer").alias("missing_customer"),
        col("has_null_price").alias("missing_price"),
        isnull("sale_date").alias("missing_date"),
    )


def reconcile(
    deduplicated: DataFrame, sales: DataFrame, daily_revenue: DataFrame
) -> DataFrame:
    """Reconcile daily Bronze counts and amounts with duplicates, invalid sales and Gold revenue.

    ``deduplicated`` is the result of ``distinct_sales`` on Bronze. Each layer is summed
    independently to detect a Silver or Gold table that is out of sync with Bronze. Evaluating the
    result raises an error if any day does not balance to the cent.
    """
    amount = (col("quantity") * col("unit_price")).cast(AMOUNT_TYPE)
    copy_count = col("copies")
    is_valid = col("is_valid_record")
    bronze_entries = deduplicated.select(
        "sale_date",
        copy_count.alias("bronze_rows"),
        (copy_count - 1).alias("duplicate_rows"),
        (copy_count * amount).alias("bronze_amount"),
        ((copy_count - 1) * amount).alias("duplicate_amount"),
    )
    silver_entries = sales.select(
        "sale_date",
        (~is_valid).cast("int").alias("invalid_rows"),
        is_valid.cast("int").alias("valid_rows"),
        when(~is_valid, amount).alias("invalid_amount"),
    )
    gold_entries = daily_revenue.select(
        "sale_date", col("total_revenue").alias("gold_revenue")
    )
    count_columns = ["bronze_rows", "duplicate_rows", "invalid_rows", "valid_rows"]
    amount_columns = [
        "bronze_amount",
        "duplicate_amount",
        "invalid_amount",
        "gold_revenue",
    ]
    daily_totals = (
        union_by_name([bronze_entries, silver_entries, gold_entries])
        .groupBy("sale_date")
        .agg(
            *(
                null_as_zero(F.sum(name)).alias(name)
                for name in count_columns + amount_columns
            )
        )
    )
    counts_match, amounts_match = (
        col(total) == sum(map(col, parts))
        for total, *parts in (count_columns, amount_columns)
    )
    error = raise_error(concat(lit("layers do not balance: "), to_json(struct("*"))))
    balance_check = when(counts_match & amounts_match, True).otherwise(error)
    return (
        daily_totals.withColumn("balances", balance_check)
        .filter("balances")
        .drop("balances")
    )


def vendor_scorecard(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Count files and duplicate, invalid, valid and late rows per vendor and load month."""
    load_date = to_date(INGESTED_AT)
    group_keys = [
        vendor_of(SOURCE_FILE).alias("vendor"),
        truncate_to_month(load_date).alias("load_month"),
    ]
    delay_days = datediff(load_date, silver.checked_values(SALES)["sale_date"])
    bronze_counts = raw.groupBy(group_keys).agg(
        count_distinct(SOURCE_FILE).alias("files"),
        count("*").alias("total_rows"),
        count_if(delay_days > ON_TIME_DAYS).alias("late_rows"),
    )
    silver_counts = sales.groupBy(group_keys).agg(
        count_if(~col("is_valid_record")).alias("invalid_rows"),
        count_if("is_valid_record").alias("valid_rows"),
    )
    total = col("total_rows")
    invalid = col("invalid_rows")
    valid = col("valid_rows")
    return (
        bronze_counts.join(
            scale_report_shuffle(silver_counts, raw), ["vendor", "load_month"], "left"
        )
        .fillna(0)
        .select(
            "vendor",
            "load_month",
            "files",
            total,
            (total - invalid - valid).alias("duplicate_rows"),
            invalid,
            valid,
            "late_rows",
            safe_divide(valid, total).alias("valid_share"),
        )
    )


def audit_sample(sales: DataFrame, per_stratum: int = 50, seed: int = 0) -> DataFrame:
    """Return a uniform sample of Silver sales, stratified by vendor and validity.

    Sales are ranked by a hash of their key and the seed, so the sample does not depend on row order
    or partitioning. Each task emits only its lowest hashes per stratum.
    """
    stratum_keys = ["vendor", "is_valid_record"]
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    sample_hash = xxhash64(lit(seed), *SALE_KEY, *map(isnull, SALE_KEY))
    hashed = sales.withColumns({"vendor": vendor_of(SOURCE_FILE), "lot": sample_hash})
    stratum_sizes = hashed.groupBy(stratum_keys).agg(count("*").alias("stratum_rows"))
    sample_no = row_number().over(
        Window.partitionBy(stratum_keys).orderBy("lot", *SALE_KEY)
    )
    sampled = hashed.withColumn("sample_no", sample_no).filter(
        col("sample_no") <= per_stratum
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "sample_no", "stratum_rows", "sale_id", *SALE_KEY
    )
