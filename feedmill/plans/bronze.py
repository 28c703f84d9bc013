"""Bronze layer: raw vendor records with source file and ingestion time metadata."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from feedmill.functions.csv import field_value
from feedmill.functions.dates import timestamp_ntz_literal, utc_now
from feedmill.functions.numbers import null_as_zero
from feedmill.functions.text import normalize_to_letters
from feedmill.operators.joins import union_by_name
from feedmill.session import run_concurrently
from feedmill.sources.feeds import (
    CORRUPT_RECORD,
    CUSTOMERS,
    FEEDS,
    INGESTED_AT,
    INVENTORY,
    SALES,
    SOURCE_FILE,
    Feed,
)
from feedmill.sources.landing import (
    LandedFiles,
    column_positions,
    flat_file_fingerprint,
    join_file_metadata,
    missing_columns,
)
from feedmill.storage.files import Folder
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.scratch import materialize, scratch_scope
from feedmill.storage.table import Table, Tags

log = logging.getLogger(__name__)

# Run number recorded in the file ledger for a full load; incremental runs start at 1.
FULL_LOAD = 0

# Tag used to verify that a table and its file ledger come from the same full load.
FULL_LOAD_TAG = "full_load"

# Tag recording the landing directory a table was last loaded from.
LANDING_TAG = "landing_dir"

# Columns whose null counts are included in the load profile.
NULL_CHECK_COLUMNS = {
    SALES: ("customer_id", "unit_price"),
    INVENTORY: ("supplier",),
    CUSTOMERS: ("email", "phone"),
}


def load(
    landing_dir: str,
    feeds: Iterable[Feed],
    bronze: Namespace,
    ingested_at: datetime,
    tags: Tags | None = None,
) -> None:
    """Overwrite the feeds' tables and record their files so later runs do not reingest them."""
    landing_dir = Folder(bronze.spark, landing_dir).path
    tags = {
        **(tags or {}),
        FULL_LOAD_TAG: ingested_at.isoformat(),
        LANDING_TAG: landing_dir,
    }
    tags |= {
        feed.flat_file: flat_file_fingerprint(bronze.spark, landing_dir, feed)
        for feed in FEEDS
    }

    def ingest_feed(feed: Feed) -> DataFrame:
        landed = LandedFiles.from_folder(bronze.spark, landing_dir, feed)
        files = landed.names.withColumn("loaded_in_run", lit(FULL_LOAD))
        file_ledger(feed, bronze).overwrite(files, tags)
        return landed.rows(timestamp_ntz_literal(ingested_at))

    bronze.rebuild({feed.table: partial(ingest_feed, feed) for feed in feeds}, tags)


def file_ledger(feed: Feed, bronze: Namespace) -> Table:
    """Return the table that tracks a feed's ingested files and the run that loaded each."""
    return bronze.table(f"loaded_{feed.name}_files")


def fully_loaded_files(feed: Feed, bronze: Namespace) -> DataFrame:
    """Return the latest full load's files, raising if they were recorded but never written."""
    ledger = file_ledger(feed, bronze)
    table = bronze.table(feed.table)
    if ledger.tags().get(FULL_LOAD_TAG) != table.tags().get(FULL_LOAD_TAG):
        raise RuntimeError(
            f"the latest full load of {feed.name} is unfinished; run it again"
        )
    return ledger.read().filter(col("loaded_in_run") == FULL_LOAD)


def load_feed(landing_dir: str, feed: Feed, bronze: Namespace) -> DataFrame:
    """Overwrite one feed's Bronze table from the landing directory and return the stored rows."""
    load(landing_dir, [feed], bronze, utc_now())
    return bronze.read(feed.table)


def load_layer(landing_dir: str, bronze: Namespace) -> DataFrame:
    """Overwrite all Bronze tables with one ingestion time and return the ``profile_load`` report.

    Also logs the schema of each table.
    """
    load(landing_dir, FEEDS, bronze, utc_now())
    log_schemas(bronze)
    return profile_load(bronze)


def log_schemas(bronze: Namespace) -> None:
    for feed, df in read_stored_feeds(bronze).items():
        log.info(
            "schema of %s.%s:\n%s", bronze.name, feed.table, df.schema.treeString()
        )


def read_stored_feeds(bronze: Namespace) -> dict[Feed, DataFrame]:
    """Read each feed's Bronze rows as input for Silver, excluding withdrawn files."""
    return {
        feed: exclude_withdrawn_files(bronze.read(feed.table), feed, bronze)
        for feed in FEEDS
    }


def withdrawal_ledger(bronze: Namespace) -> Table:
    """Return the table of vendor-withdrawn sales files, whose rows Bronze keeps for audit only."""
    return bronze.table("withdrawn_sales_files")


def exclude_withdrawn_files(df: DataFrame, feed: Feed, bronze: Namespace) -> DataFrame:
    """Filter out a feed's rows that came from withdrawn files."""
    ledger = withdrawal_ledger(bronze)
    return (
        filter_by_source_files(df, ledger.read(), "anti")
        if feed == SALES and ledger.current()
        else df
    )


def filter_by_source_files(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Keep ("semi") or drop ("anti") the rows whose ``_source_file`` is in ``files``."""
    return join_file_metadata(df, files, [SOURCE_FILE], files.count(), how)


def schema_report(bronze: Namespace) -> DataFrame:
    """Report the position, data type and non-null count of every column in the feed tables."""

    def describe(feed: Feed) -> DataFrame:
        df = bronze.read(feed.table)
        column_stats = [
            struct(
                lit(feed.table).alias("table_name"),
                lit(position).alias("column_position"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count(name).alias("filled_rows"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(map(describe, FEEDS))


def stored_versions(bronze: Namespace) -> Tags:
    """Return each Bronze table's current version, for tagging downstream Silver tables."""
    return {feed.table: bronze.table(feed.table).current().number for feed in FEEDS}


def profile_load(bronze: Namespace) -> DataFrame:
    """Return row and null counts for each feed, scanning each table once."""

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        null_counts = (
            count_if(isnull(name)).alias(f"null_{name}")
            for name in NULL_CHECK_COLUMNS[feed]
        )
        metrics = df.agg(
            lit(feed.name).alias("feed"), count("*").alias("total_rows"), *null_counts
        )
        return metrics.unpivot("feed", None, "metric", "row_count")

    return union_by_name(profile_feed(feed, bronze.read(feed.table)) for feed in FEEDS)


def adopt_extract(extract: DataFrame, feed: Feed, bronze: Namespace) -> None:
    """Initialize a Bronze table from an extract that was loaded and parsed elsewhere."""
    null_corrupt_record = lit(None).cast("string").alias(CORRUPT_RECORD)
    df = extract.select(*feed.columns, null_corrupt_record, INGESTED_AT, SOURCE_FILE)
    bronze.table(feed.table).overwrite(df)


def check_headers(landed: LandedFiles) -> DataFrame:
    """Validate each file's header, reporting missing columns and the number of unexpected fields.

    A file is ``accepted`` if it has neither. Case, column order and punctuation are ignored.
    """
    feed = landed.feed
    matched_count = len(feed.columns) - size("missing")
    return (
        landed.files()
        .withColumn("positions", column_positions(col("header"), feed))
        .withColumn("missing", missing_columns(col("positions"), feed))
        .withColumn(
            "unexpected_fields", null_as_zero(array_size("header")) - matched_count
        )
        .select(
            "file_id",
            "file_name",
            ((size("missing") == 0) & (col("unexpected_fields") == 0)).alias(
                "accepted"
            ),
            array_join("missing", ",").alias("missing_columns"),
            "unexpected_fields",
            "records",
        )
    )


def rejection_log(feed: Feed, bronze: Namespace) -> Table:
    """Return the table of files rejected entirely by header validation, with the reasons."""
    return bronze.table(f"refused_{feed.name}_files")


def build_rejection_entries(header_checks: DataFrame, rejected_at: Column) -> DataFrame:
    """Build ``rejection_log`` entries from the results of ``check_headers``."""
    return (
        header_checks.filter("NOT accepted")
        .drop("accepted")
        .withColumn("refused_at", rejected_at)
    )


def append_conforming(landed: LandedFiles, bronze: Namespace) -> DataFrame:
    """Append files with valid headers, log the rejected ones, and return a per-file report."""
    feed = landed.feed
    now = timestamp_ntz_literal(utc_now())
    header_checks = materialize(check_headers(landed))
    is_accepted = col("accepted")
    rejection_log(feed, bronze).append(build_rejection_entries(header_checks, now))
    bronze.table(feed.table).append(
        landed.only(header_checks.filter(is_accepted)).rows(now)
    )
    return header_checks.select(
        lit(feed.name).alias("feed"),
        "file_name",
        "accepted",
        "missing_columns",
        "unexpected_fields",
        when(is_accepted, col("records")).otherwise(0).alias("rows_appended"),
        bronze.read(feed.table).agg(count("*")).scalar().alias("table_rows"),
    )


def corrupt_records(landed: LandedFiles) -> DataFrame:
    """Return lines whose field count differs from the header's, with file name and line number."""
    corrupt = landed.records().filter("is_corrupt")
    return corrupt.select(
        lit(landed.feed.name).alias("feed"),
        "file_name",
        "line_no",
        "line_text",
        "expected_fields",
        "found_fields",
    )


def quarantine_corrupt_records(
    landed_feeds: Iterable[LandedFiles], bronze: Namespace
) -> DataFrame:
    """Overwrite the ``quarantine`` table with the corrupt records from the given feeds."""
    return bronze.store("quarantine", union_by_name(map(corrupt_records, landed_feeds)))


def unmatched_fields(landed: LandedFiles) -> DataFrame:
    """Return the values that map to no feed column, with their source location and ``reason``."""
    index, name = col("index"), col("field_name")
    extra_fields = expr(
        "transform(fields, (field, at) -> if(array_contains(positions, at), '', field))"
    )
    values = (
        landed.records()
        .select("*", posexplode(extra_fields).alias("index", "field"))
        .withColumn("field_value", field_value(col("field")))
        .dropna(subset="field_value")
    )
    headers = landed.headers.select("file_id", "header")
    declared_columns = (
        normalize_to_letters(lit(column)) for column in landed.feed.columns
    )
    reason = (
        when(index >= null_as_zero(array_size("header")), "beyond_header")
        .when(normalize_to_letters(name).isin(*declared_columns), "repeated_column")
        .otherwise("undeclared_column")
    )
    return (
        join_file_metadata(values, headers, ["file_id"], landed.file_count)
        .withColumn("field_name", get("header", index))
        .select(
            lit(landed.feed.name).alias("feed"),
            "file_name",
            "line_no",
            (index + 1).alias("field_position"),
            "field_name",
            "field_value",
            reason.alias("reason"),
            "is_corrupt",
        )
    )


def store_unmatched_fields(landing_dir: str, bronze: Namespace) -> DataFrame:
    """Overwrite the ``unmatched_fields`` table with landed values that have no Bronze column."""
    with scratch_scope():
        readers = [
            partial(LandedFiles.from_folder, bronze.spark, landing_dir, f)
            for f in FEEDS
        ]
        unmatched = map(unmatched_fields, run_concurrently(bronze.spark, readers))
        return bronze.store("unmatched_fields", union_by_name(unmatched))
