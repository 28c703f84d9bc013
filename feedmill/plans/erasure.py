"""Erase the personally identifiable information (PII) of long-inactive customers.

Customer IDs and all sales metrics are retained. Inactivity is determined without using PII, so an
interrupted erasure can be completed by rerunning it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from feedmill.operators.joins import look_up, union_by_name
from feedmill.plans import silver
from feedmill.sources.feeds import CORRUPT_RECORD, CUSTOMERS, INGESTED_AT, SALES
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.scratch import materialize, scratch_scope
from feedmill.storage.table import Table

# PII column names across all layers.
PII_COLUMNS = ("full_name", "customer_name", "email", "phone", "city")

# Placeholder for the raw text of a corrupt record, which also contains PII.
ERASED_LINE = "(erased)"


def erase_inactive(lakehouse: Lakehouse, cutoff: date) -> list[str]:
    """Erase PII in all layers for customers with no record or valid sale on or after ``cutoff``.

    Rewrites the three customer tables and removes any superseded files written by this run.
    Feedmill never deletes other files, so directories from earlier runs are returned instead.
    The erasure is complete only once the caller has deleted those and the vendors' source files.
    """
    ledger = erasure_ledger(lakehouse)
    stale_paths = []
    with scratch_scope():
        inactive_ids = materialize(_find_inactive_customer_ids(lakehouse, cutoff))
        ledger.create(inactive_ids.schema)
        ledger.append(inactive_ids.subtract(ledger.read()))
        for table in customer_tables(lakehouse):
            version = table.version()
            version = table.overwrite(
                _erase_pii(table.read(), inactive_ids),
                version.tags,
                version.partition_by,
            )
            active_dirs = {folder.partition("/")[0] for folder in version.folders}
            table.data.remove_own(keep=active_dirs)
            stale_paths += [
                f"{table.data.path}/{n}"
                for n in table.data.names()
                if n not in active_dirs
            ]
    return stale_paths


def erasure_ledger(lakehouse: Lakehouse) -> Table:
    """Return the table of customer IDs whose PII has been erased."""
    return lakehouse.bronze.table("erased_customers")


def customer_tables(lakehouse: Lakehouse) -> list[Table]:
    return [
        lakehouse.bronze.table(CUSTOMERS.table),
        lakehouse.silver.table(CUSTOMERS.name),
        lakehouse.gold.table("customer_summary"),
    ]


def audit_erasure(lakehouse: Lakehouse) -> DataFrame:
    """Return the customer summary with ``is_erased`` and remaining Bronze and Silver PII counts."""
    *upstream_dfs, summary = (table.read() for table in customer_tables(lakehouse))

    def count_pii_values(df: DataFrame, name: str) -> DataFrame:
        non_null_flags = (
            isnotnull(column).cast("int")
            for column in PII_COLUMNS
            if column in df.columns
        )
        return df.select("customer_id", sum(non_null_flags).alias(name))

    count_cols = ["bronze_details", "silver_details"]
    erased = erasure_ledger(lakehouse).read().withColumn("is_erased", lit(True))
    erasure_status = (
        union_by_name([erased, *map(count_pii_values, upstream_dfs, count_cols)])
        .groupBy("customer_id")
        .agg(
            F.max("is_erased").alias("is_erased"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    return look_up(summary, erasure_status, ["customer_id"]).fillna(
        {"is_erased": False}
    )


def _find_inactive_customer_ids(lakehouse: Lakehouse, cutoff: date) -> DataFrame:
    records = lakehouse.bronze.read(CUSTOMERS.table).dropna(subset="customer_id")
    last_ingested = records.groupBy("customer_id").agg(
        F.max(col(INGESTED_AT).cast("date")).alias("day")
    )
    sales = silver.valid_sales(lakehouse.silver.read(SALES.name))
    recent_buyers = (
        sales.filter(col("sale_date") >= cutoff).select("customer_id").distinct()
    )
    return (
        last_ingested.filter(col("day") < cutoff)
        .join(recent_buyers, "customer_id", "anti")
        .drop("day")
    )


def _erase_pii(df: DataFrame, inactive_ids: DataFrame) -> DataFrame:
    replacements = {
        **dict.fromkeys(PII_COLUMNS, lit(None)),
        "has_full_contact": lit(False),
        CORRUPT_RECORD: when(isnotnull(CORRUPT_RECORD), ERASED_LINE),
    }
    flagged = look_up(
        df, inactive_ids.withColumn("expired", lit(True)), ["customer_id"]
    )
    redacted_cols = {
        name: when(col("expired"), replacement).otherwise(col(name))
        for name, replacement in replacements.items()
        if name in df.columns
    }
    return flagged.withColumns(redacted_cols).drop("expired")
