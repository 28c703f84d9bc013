"""Replay archived data for backfills and restart testing."""

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    lag,
    lit,
    pmod,
    repeat,
    when,
    xxhash64,
)

from feedmill.functions.csv import BYTE_ORDER_MARK
from feedmill.functions.dates import timestamp_ntz_literal
from feedmill.functions.numbers import null_as_zero
from feedmill.operators.joins import look_up
from feedmill.session import run_concurrently
from feedmill.sources.feeds import SOURCE_FILE, Feed
from feedmill.sources.landing import parts_label
from feedmill.storage.parquet import compact_writer
from feedmill.storage.scratch import scratch_folder

LINES_PER_PART = 2_000_000
NUM_WAVES = 3


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the files in a line archive to a landing folder as CSV deliveries.

    Each file is split into parts that start with its header, so no task writes more than
    ``lines_per_part`` of its lines. Missing lines, including the header, are written as blank
    lines to preserve the original line numbers regardless of part size.
    """
    text = col("line_text")
    line_no = col("line_no")
    partition_cols = ["file_name", "first_line"]
    data_line_no = when(line_no == 1, 2).otherwise(line_no)
    first_line = data_line_no - pmod(data_line_no - 2, lit(lines_per_part))
    lines = archive.withColumn("first_line", first_line)
    unnamed_column_header = '""'
    header = when(text.isin("", BYTE_ORDER_MARK), unnamed_column_header).otherwise(text)
    part_headers = (
        lines.groupBy("file_name")
        .agg(collect_set("first_line"), F.max(when(line_no == 1, header)))
        .toDF(*partition_cols, "line_text")
        .withColumn("first_line", explode("first_line"))
        .withColumn("line_no", col("first_line") - 1)
        .fillna({"line_text": ""})
    )
    gap_size = null_as_zero(
        line_no
        - lag(line_no).over(Window.partitionBy(partition_cols).orderBy(line_no))
        - 1
    )
    (
        lines.filter(line_no != 1)
        .unionByName(part_headers, allowMissingColumns=True)
        .withColumn("file_name", parts_label("file_name"))
        .withColumn("line_text", concat(repeat(lit("\n"), gap_size.cast("int")), text))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select("line_text", *partition_cols)
        .write.mode("append")
        .partitionBy(partition_cols)
        .text(folder)
    )


def restore_feeds(
    spark: SparkSession, archives: Mapping[Feed, DataFrame], folder: str
) -> None:
    """Restore each feed's archived files to ``<folder>/<feed>`` concurrently."""
    archives_by_path = {
        f"{folder}/{feed.name}": archive for feed, archive in archives.items()
    }
    run_concurrently(
        spark,
        [partial(restore_files, df, path) for path, df in archives_by_path.items()],
    )


def split_by_arrival(
    archive: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split an archive into files that started arriving before ``cutoff`` and all other files."""
    early_files = (
        archive.filter(col("landed_at") < timestamp_ntz_literal(cutoff))
        .select("file_name")
        .distinct()
    )
    before, after = (
        look_up(archive, early_files, ["file_name"], how) for how in ("semi", "anti")
    )
    return before, after


def assign_wave(file_name: Column | str, num_waves: int = NUM_WAVES) -> Column:
    """Assign each file to a replay wave by name hash, ignoring age so many rows arrive late."""
    return pmod(xxhash64(file_name), lit(num_waves))


class BronzeReplay:
    """Replays Bronze rows in waves into a scratch ``inbox`` folder used as a streaming source."""

    def __init__(self, rows: DataFrame, num_waves: int = NUM_WAVES):
        self._waves = num_waves
        self._folder = scratch_folder(rows.sparkSession)
        # Write each wave separately; a single partitioned write would sort all rows in each task.
        for wave in range(num_waves):
            wave_df = rows.filter(assign_wave(SOURCE_FILE, num_waves) == wave)
            compact_writer(wave_df).parquet(f"{self._folder.path}/waiting/{wave}")
        self.inbox = self._folder.create_folder("inbox")

    def __iter__(self) -> Iterator[int]:
        """Move one wave into the inbox per iteration and yield its index."""
        for wave in range(self._waves):
            self._folder.rename(f"waiting/{wave}", f"inbox/{wave}")
            yield wave
