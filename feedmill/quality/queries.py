"""Data quality reports exposed as named queries over a dataset."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill.dataset import open_dataset
from feedmill.operators.joins import union_by_name
from feedmill.plans.silver import SALE_KEY
from feedmill.quality import audits, conflicts, layouts, profiles, repairs, timeliness
from feedmill.session import run_concurrently
from feedmill.sources.feeds import FEEDS, SALES, Feed
from feedmill.sources.landing import LandedFiles


def bronze_feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a few raw rows of each feed's error-prone columns to spot-check a load."""
    return _union_feed_reports(spark, data_dir, profiles.preview)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every vendor column in Bronze."""
    return _union_feed_reports(spark, data_dir, profiles.column_profile)


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates by feed, vendor and format, including those that match no format."""
    return _union_feed_reports(spark, data_dir, profiles.date_formats)


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that cleaning nulls out, with their row counts."""
    return _union_feed_reports(spark, data_dir, profiles.rejected_values)


def rejected_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each rejected value and suggest a repair where possible."""
    return _union_feed_reports(spark, data_dir, repairs.suggest_repairs)


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sales and revenue that repairing rejected values would recover."""
    dataset = open_dataset(spark, data_dir)
    sales = dataset.reusable(dataset.valid_sales().select(*SALE_KEY, "line_revenue"))
    return repairs.recoverable_revenue(dataset.raw(SALES), sales)


def vendor_delivery_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor delivers each feed and flag overdue vendors."""
    return _union_feed_reports(spark, data_dir, timeliness.delivery_cadence)


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of sales and revenue ingested, by days since the sale."""
    return timeliness.arrival_delays(open_dataset(spark, data_dir).raw(SALES))


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each landed file from all of its values."""
    return _union_landed_file_reports(spark, data_dir, profiles.inferred_types)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers each vendor has used and count the values dropped from unmapped fields."""
    return _union_landed_file_reports(spark, data_dir, layouts.header_drift)


def corrupt_record_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each malformed line and suggest a repair where possible."""
    return _union_landed_file_reports(spark, data_dir, layouts.diagnose_corrupt_records)


def sales_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Bronze sales row reached Gold and, if not, why."""
    return audits.exclusion_audit(open_dataset(spark, data_dir).raw(SALES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify per day that every Bronze row and amount is a duplicate, invalid or in Gold."""
    return audits.reconcile(*open_dataset(spark, data_dir).sales_layers())


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late sales rows per vendor and month."""
    dataset = open_dataset(spark, data_dir)
    return audits.vendor_scorecard(dataset.raw(SALES), dataset.sales())


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of each vendor's valid and invalid sales for manual review."""
    return open_dataset(spark, data_dir).sales_report(audits.audit_sample)


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs that were sent with conflicting values and may be double-counted."""
    return open_dataset(spark, data_dir).sales_report(conflicts.sale_id_conflicts)


def inventory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting stock reports for the same product and date."""
    return conflicts.stock_report_conflicts(
        open_dataset(spark, data_dir).stock_reports()
    )


def orphan_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer IDs referenced by sales but missing from the other feeds."""
    dataset = open_dataset(spark, data_dir)
    return conflicts.orphan_keys(
        dataset.valid_sales(), dataset.inventory(), dataset.customers()
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales priced far from the product median, e.g. due to a misplaced decimal point."""
    dataset = open_dataset(spark, data_dir)
    return conflicts.price_outliers(
        dataset.reusable(dataset.valid_sales().select("sale_id", *SALE_KEY))
    )


def _union_feed_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return union_by_name(report(dataset.raw(feed), feed) for feed in FEEDS)


def _union_landed_file_reports(
    spark: SparkSession, data_dir: str, report: Callable[[LandedFiles], DataFrame]
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return union_by_name(
        map(
            report,
            run_concurrently(spark, [partial(dataset.landed, feed) for feed in FEEDS]),
        )
    )
