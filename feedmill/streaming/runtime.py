"""Shared options, sources and checkpointing for the streaming jobs.

Rows can arrive arbitrarily late, so a state store could never evict anything. The jobs keep their
state in regular partitioned tables instead, and each batch touches only the affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from feedmill.operators.joins import union_by_name
from feedmill.plans.bronze import exclude_withdrawn_files, withdrawal_ledger
from feedmill.sources.feeds import SALES, Feed
from feedmill.storage.lakehouse import Namespace
from feedmill.storage.scratch import scratch_scope
from feedmill.storage.table import Table

BATCH_TAG = "stream_batch"
HISTORY_TAG = "source_history"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size settings for a streaming query.

    interval: trigger interval, such as "1 minute"; None processes the available data and stops.
    max_batch_bytes: maximum bytes read from a directory per batch; None means no limit.
    """

    interval: str | None = None
    max_batch_bytes: int | None = 64 * 2**30


@dataclass(frozen=True)
class Source:
    """A streaming source whose ``rows`` function maps a batch of ``events`` to Bronze rows.

    ``history`` is a token that changes when previously delivered rows are retracted.
    """

    feed: Feed
    events: DataFrame
    rows: Callable[[DataFrame], DataFrame]
    history: str

    def no_rows(self) -> DataFrame:
        return self.events.sparkSession.createDataFrame([], self.feed.schema)


def file_reader(spark: SparkSession, options: StreamOptions) -> DataStreamReader:
    # By default Spark ignores a new file whose modification time is a week behind the newest.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if options.max_batch_bytes:
        return reader.option("maxBytesPerTrigger", options.max_batch_bytes)
    return reader


def stream_from_folder(
    spark: SparkSession, input_dir: str, feed: Feed, options: StreamOptions
) -> Source:
    """Stream a feed's Bronze rows from Parquet files as they arrive under ``input_dir``."""
    stream_df = file_reader(spark, options).schema(feed.schema).parquet(input_dir)
    return Source(feed, stream_df, lambda batch_df: batch_df, "files")


def stream_from_bronze(bronze: Namespace, feed: Feed) -> Source:
    """Stream a Bronze table's current snapshot, followed by the rows added in each new version.

    Rows from failed loads are never visible. After a reload, rollback or withdrawal, a running
    stream fails on its next batch and rebuilds its tables on restart.
    """
    table = bronze.table(feed.table)

    def get_history_token(version: int | None) -> str:
        num_withdrawals = (
            len(withdrawal_ledger(bronze).versions) if feed == SALES else 0
        )
        return f"{table.version(version).base}.{num_withdrawals}"

    history_token = get_history_token(None)

    def read_new_rows(batch_df: DataFrame) -> DataFrame:
        min_version, max_version = batch_df.agg(
            F.min("number"), F.max("number")
        ).first()
        if max_version is None:
            return table.read(only=()).select(feed.schema.names)
        if get_history_token(max_version) != history_token:
            raise RuntimeError(
                f"rows of {feed.table} were taken back; start the stream again"
            )
        new_df = (
            table.read_changes(min_version - 1, max_version)[0]
            if min_version
            else table.read(max_version)
        )
        return exclude_withdrawn_files(new_df, feed, bronze).select(feed.schema.names)

    no_limit_options = StreamOptions(max_batch_bytes=None)
    versions_df = (
        file_reader(bronze.spark, no_limit_options)
        .schema("number int")
        .json(table.versions.path)
    )
    return Source(feed, versions_df, read_new_rows, history_token)


def prepare_target_table(
    table: Table, schema: StructType, partition_by: str, *sources: Source
) -> None:
    """Create the target table, or truncate it if the history of its sources has changed."""
    history_token = " ".join(source.history for source in sources)
    if table.tags().get(HISTORY_TAG) != history_token:
        table.clear(schema, {HISTORY_TAG: history_token}, partition_by)


def start_job(
    sources: Sequence[Source],
    process_batch: Callable[..., None],
    table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the batch ID and each source's Bronze rows.

    The checkpoint is stored in the target table's directory and resets when the table is truncated.
    """
    events_df = union_by_name(
        s.events.withColumn("source", lit(i)) for i, s in enumerate(sources)
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_dfs = (batch_df.filter(col("source") == i) for i in range(len(sources)))
        bronze_dfs = [
            s.rows(df.select(s.events.columns)) for s, df in zip(sources, event_dfs)
        ]
        process_batch(batch_id, *bronze_dfs)

    return start_foreach_batch(
        events_df,
        dispatch_batch,
        f"{table.path}/progress-{table.version().base}",
        options,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per batch and checkpoints to ``checkpoint_dir``."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
    return writer.foreachBatch(process_with_cleanup).start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is being replayed because the stream failed after committing it."""
    last_batch_id = table.tags().get(BATCH_TAG, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.name} holds batch {last_batch_id}, but its saved progress is lost"
        )
    return last_batch_id == batch_id
