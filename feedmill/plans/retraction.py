"""Withdrawal of sales files that a vendor recalls after ingestion.

Bronze retains their rows for auditing. The files are first recorded in a withdrawal ledger, and
all later builds, updates and streams exclude them. An interrupted withdrawal is safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.operators.pruning import find_candidate_matches
from feedmill.plans import bronze, gold, silver
from feedmill.sources.feeds import SALES, SOURCE_FILE
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.scratch import materialize, scratch_scope


def withdraw_files(lakehouse: Lakehouse, file_names: DataFrame) -> None:
    """Update Silver and Gold to exclude the source files listed in a single-column DataFrame.

    A sale that also appears in another file is replaced by its highest-ranked remaining duplicate.
    Only the date partitions containing a withdrawn sale are rewritten.
    """
    ledger = bronze.withdrawal_ledger(lakehouse.bronze)
    table = lakehouse.silver.table(SALES.name)
    files = file_names.toDF(SOURCE_FILE).distinct()
    ledger.create(files.schema)
    with scratch_scope():
        new_files = materialize(files.subtract(ledger.read()))
        if not new_files.isEmpty():
            ledger.append(new_files)

        withdrawn = materialize(
            bronze.filter_by_source_files(table.read(), ledger.read(), "semi")
        )
        if affected_partitions := table.partitions_of(withdrawn):
            bronze_sales = lakehouse.bronze.table(SALES.table).read(
                table.tags().get(SALES.table)
            )
            candidates = silver.clean_sales(
                bronze.exclude_withdrawn_files(bronze_sales, SALES, lakehouse.bronze)
            )
            candidates = silver.deduplicate_sales(
                find_candidate_matches(withdrawn, candidates, silver.SALE_KEY)
            )
            replacements = join_nulls_equal(
                candidates, withdrawn.select(*silver.SALE_KEY), silver.SALE_KEY, "semi"
            )
            retained = bronze.exclude_withdrawn_files(
                table.read(only=affected_partitions), SALES, lakehouse.bronze
            )
            tags = {gold.REMOVAL_TAG: len(table.versions)}
            table.replace(
                affected_partitions,
                replacements.select(retained.columns),
                tags,
                retained,
            )
            gold.recompute_affected_totals(
                lakehouse.gold.table(gold.TOTALS_TABLE), table, withdrawn
            )
    gold.update_layer(lakehouse.silver, lakehouse.gold)


def withdrawal_impact_by_day(
    before: DataFrame, after: DataFrame, file_names: DataFrame
) -> DataFrame:
    """Count the Silver sales kept, replaced and removed by a withdrawal, per day in ``before``."""
    retained = bronze.filter_by_source_files(
        before, file_names.toDF(SOURCE_FILE), "anti"
    )
    states = {"before": before, "kept": retained, "after": after}
    combined = union_by_name(
        sales.select("sale_date", lit(1).alias(name)) for name, sales in states.items()
    )
    return combined.groupBy("sale_date").agg(
        count("kept").alias("kept_rows"),
        (count("after") - count("kept")).alias("replaced_rows"),
        (count("before") - count("after")).alias("removed_rows"),
    )
