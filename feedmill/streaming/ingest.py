"""Exactly-once ingestion of landed CSV files into Bronze, continuously or in scheduled runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmill.functions.dates import timestamp_ntz_literal, utc_now
from feedmill.plans.bronze import (
    LANDING_TAG,
    check_headers,
    file_ledger,
    fully_loaded_files,
    load_feed,
    rejection_log,
    build_rejection_entries,
)
from feedmill.sources.feeds import CORRUPT_RECORD, SOURCE_FILE, Feed
from feedmill.sources.landing import (
    LandedFiles,
    flat_file_fingerprint,
    with_split_metadata,
)
from feedmill.storage.files import Folder
from feedmill.storage.journal import Journal
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.scratch import materialize
from feedmill.storage.table import SchemaMismatch
from feedmill.streaming.runtime import (
    BATCH_TAG,
    StreamOptions,
    file_reader,
    is_batch_committed,
    start_foreach_batch,
)

LEDGER_SCHEMA = "file_id string, file_name string, loaded_in_run int"


def ingest_files(
    landing_dir: str,
    feed: Feed,
    bronze: Namespace,
    options: StreamOptions = StreamOptions(),
    strict: bool = False,
) -> StreamingQuery:
    """Start a stream that appends new files under ``<landing_dir>/<feed>`` to Bronze.

    The streaming checkpoint tracks files from earlier runs, and the file ledger tracks those from
    a full load. Every loaded file is added to the ledger, even if it has no records. If ``strict``,
    a file whose header does not match the feed is recorded in the rejection log instead.
    """
    spark = bronze.spark
    table = bronze.table(feed.table)
    ledger = file_ledger(feed, bronze)
    table.create(feed.bronze_schema)
    ledger.create(StructType.fromDDL(LEDGER_SCHEMA))
    full_load_files = fully_loaded_files(feed, bronze)
    run_log = Journal(spark, f"{table.path}/runs")
    run_tags = {
        "run_no": len(run_log) + 1,
        LANDING_TAG: Folder(spark, landing_dir).path,
    }
    run_log.add(
        run_tags["run_no"] - 1, {**run_tags, "started_at": utc_now().isoformat()}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tags = {**run_tags, BATCH_TAG: batch_id}
        now = timestamp_ntz_literal(utc_now())
        landed = LandedFiles.from_scan(batch_df, feed).without(full_load_files)
        if strict:
            header_checks = materialize(check_headers(landed))
            rejections = rejection_log(feed, bronze)
            if not is_batch_committed(rejections, batch_id):
                rejections.append(build_rejection_entries(header_checks, now), tags)
            landed = landed.only(header_checks.filter("accepted"))
        if landed.names.isEmpty():
            return
        if not is_batch_committed(table, batch_id):
            table.append(landed.rows(now), tags)
        if not is_batch_committed(ledger, batch_id):
            loaded_in_run = lit(table.tags()["run_no"])
            ledger.append(landed.names.withColumn("loaded_in_run", loaded_in_run), tags)

    stream_df = file_reader(spark, options).text(f"{landing_dir}/{feed.name}")
    return start_foreach_batch(
        with_split_metadata(stream_df), process_batch, f"{table.path}/progress", options
    )


def load_new_files(
    landing_dir: str,
    feed: Feed,
    bronze: Namespace,
    strict: bool = False,
    options: StreamOptions = StreamOptions(max_batch_bytes=None),
) -> None:
    """Load files that landed since the last run; run continuously if a trigger interval is set.

    A flat file such as ``sales.csv`` is overwritten rather than appended to, so the feed is fully
    reloaded if that file is new or changed when the run starts. If ``strict``, a flat file whose
    header does not match the feed raises ``SchemaMismatch``.
    """
    spark = bronze.spark
    fingerprint = flat_file_fingerprint(spark, landing_dir, feed)
    if fingerprint and fingerprint != bronze.table(feed.table).tags().get(
        feed.flat_file
    ):
        if strict:
            lines = with_split_metadata(
                spark.read.text(f"{landing_dir}/{feed.flat_file}")
            )
            header_checks = check_headers(LandedFiles.from_scan(lines, feed))
            if not header_checks.filter("NOT accepted").isEmpty():
                raise SchemaMismatch(
                    f"the header of {feed.flat_file} does not fit the feed"
                )
        load_feed(landing_dir, feed, bronze)
    if not fingerprint or Folder(spark, landing_dir).contains(feed.name):
        ingest_files(landing_dir, feed, bronze, options, strict).awaitTermination()


def loaded_files(feed: Feed, bronze: Namespace) -> DataFrame:
    """Return each loaded file with the run that loaded it and its current Bronze row counts."""
    ledger_by_file = file_ledger(feed, bronze).read().groupBy("file_name")
    bronze_by_file = bronze.read(feed.table).groupBy(
        col(SOURCE_FILE).alias("file_name")
    )
    row_counts = bronze_by_file.agg(
        count("*").alias("row_count"), count(CORRUPT_RECORD).alias("corrupt_rows")
    )
    first_runs = ledger_by_file.agg(F.min("loaded_in_run").alias("loaded_in_run"))
    return first_runs.join(row_counts, "file_name", "left").fillna(0)
