"""Read vendor CSV files, mapping each file's header to the feed's declared columns.

Spark's CSV source applies one column order to a whole folder, so a vendor who swaps two columns
would have prices loaded as quantities. This module instead scans the files as text, in splits,
and parses each line using the header of its own file.

A delivery is one CSV file or, when exported in parallel, a folder ``file_name=<name>.parts`` of
part files that each start with the header. Lines are numbered across the whole delivery: in part
path order, or from ``n`` for parts in a subfolder ``first_line=<n>``. Multiline records are not
supported.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    convert_timezone,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    transform,
    trim,
    try_url_decode,
    url_encode,
    when,
)

from feedmill.functions.csv import field_value, header_names, split_fields
from feedmill.functions.numbers import null_as_zero
from feedmill.functions.projection import evaluate_once
from feedmill.functions.text import normalize_to_letters
from feedmill.operators.joins import look_up
from feedmill.sources.feeds import CORRUPT_RECORD, INGESTED_AT, SOURCE_FILE, Feed
from feedmill.storage.files import Folder
from feedmill.storage.scratch import materialize

# An archive stores landed files as a table with one row per physical line.
ARCHIVE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, landed_at timestamp_ntz"
)

PARTS_FOLDER_PATTERN = r"/file_name=([^/]*)\.parts/(?:first_line=(-?[0-9]+)/)?[^/]+$"
SPLIT_KEY = ["file_id", "split_start", "split_length"]

# Broadcast metadata (a path and a few numbers per row) for up to this many files or splits.
# This is far above Spark's broadcast threshold because the alternative is to shuffle every line.
MAX_BROADCAST_FILES = 1_000_000


@dataclass(frozen=True)
class LandedFiles:
    """The landed CSV files of one feed.

    ``lines`` has the archive columns plus ``file_id``, which identifies the physical file.
    ``headers`` has ``file_id``, ``file_name`` and ``header`` (the column names on line 1) for
    files with a header, and at most ``file_count`` rows. ``names`` has the ``file_id`` and
    ``file_name`` of every file.
    """

    feed: Feed
    lines: DataFrame
    headers: DataFrame
    names: DataFrame
    file_count: int

    @classmethod
    def from_archive(cls, archive: DataFrame, feed: Feed) -> Self:
        lines = archive.withColumn("file_id", col("file_name"))
        headers = materialize(_parse_headers(lines.filter(col("line_no") == 1)))
        return cls(feed, lines, headers, _distinct_file_names(lines), headers.count())

    @classmethod
    def from_folder(cls, spark: SparkSession, landing_dir: str, feed: Feed) -> Self:
        """Read ``<landing_dir>/<feed>.csv`` and all files under ``<landing_dir>/<feed>``."""
        paths = feed_paths(spark, landing_dir, feed)
        if not paths:
            raise FileNotFoundError(
                f"{landing_dir} has neither {feed.name}/ nor {feed.flat_file}"
            )
        # Unless this is set, splits depend on the core count, which can change between scans.
        min_partitions_key = "spark.sql.files.minPartitionNum"
        if spark.conf.get(min_partitions_key, None) is None:
            spark.conf.set(min_partitions_key, spark.sparkContext.defaultParallelism)
        return cls.from_scan(
            with_split_metadata(spark.read.text(paths, recursiveFileLookup=True)), feed
        )

    @classmethod
    def from_scan(cls, scan_df: DataFrame, feed: Feed) -> Self:
        """Number the lines from ``with_split_metadata`` without copying or shuffling them.

        An initial scan does no parsing and materializes one row per split: the position of its
        lines within the task, and the header if the split starts a file. Later scans derive line
        numbers from this metadata, and fail if Spark's split settings have changed in between.
        """
        scan_df = scan_df.withColumn("position", monotonically_increasing_id())
        splits = materialize(_describe_splits(scan_df))
        split_count = splits.count()
        offset = col("position") - col("first_position")
        line_no = (
            when((col("split_start") == 0) & (offset == 0), 1)
            .when(offset.between(0, col("line_count") - 1), col("first_line") + offset)
            .otherwise(
                raise_error("the files are no longer split as when they were opened")
            )
        )
        lines = join_file_metadata(
            scan_df, splits.drop("opening"), SPLIT_KEY, split_count
        ).select(
            "file_id", "file_name", line_no.alias("line_no"), "line_text", "landed_at"
        )
        header_lines = splits.filter("opening != ''").withColumnRenamed(
            "opening", "line_text"
        )
        return cls(
            feed,
            lines,
            _parse_headers(header_lines),
            _distinct_file_names(splits),
            split_count,
        )

    def only(self, files: DataFrame) -> Self:
        """Keep only the files whose ``file_id`` is in ``files``."""
        return self._filtered(files, "semi")

    def without(self, files: DataFrame) -> Self:
        """Exclude the files whose ``file_id`` is in ``files``."""
        return self._filtered(files, "anti")

    def files(self) -> DataFrame:
        """Return ``file_id``, ``file_name``, ``records`` and a nullable ``header`` per file."""
        record_counts = self.lines.groupBy("file_id", "file_name").agg(
            count_if(_is_record()).alias("records")
        )
        return record_counts.join(self.headers, ["file_id", "file_name"], "left")

    def records(self) -> DataFrame:
        """Return the data lines with their parsed ``fields`` and the header's ``positions``.

        ``is_corrupt`` is true when ``found_fields`` differs from the header's ``expected_fields``.
        """
        layouts = self.headers.select(
            "file_id",
            size("header").alias("expected_fields"),
            column_positions(col("header"), self.feed).alias("positions"),
        )
        return (
            join_file_metadata(
                self.lines.filter(_is_record()), layouts, ["file_id"], self.file_count
            )
            .withColumn("expected_fields", null_as_zero("expected_fields"))
            .select("*", evaluate_once(fields=split_fields(col("line_text"))))
            .withColumn("found_fields", size("fields"))
            .withColumn("is_corrupt", col("found_fields") != col("expected_fields"))
        )

    def rows(self, ingested_at: Column | None = None) -> DataFrame:
        """Return one Bronze row per record; ``ingested_at`` defaults to the arrival time.

        A corrupt record keeps its available fields, with the raw line in ``_corrupt_record``.
        """
        ingestion_time = col("landed_at") if ingested_at is None else ingested_at
        bronze_df = self.records().select(
            *(
                get("fields", col("positions")[index]).alias(name)
                for index, name in enumerate(self.feed.columns)
            ),
            when(col("is_corrupt"), col("line_text")).alias(CORRUPT_RECORD),
            ingestion_time.alias(INGESTED_AT),
            col("file_name").alias(SOURCE_FILE),
        )
        return bronze_df.withColumns(
            {name: field_value(col(name)) for name in self.feed.columns}
        )

    def _filtered(self, files: DataFrame, how: str) -> Self:
        lines, headers, names = (
            look_up(df, files.select("file_id"), ["file_id"], how)
            for df in (self.lines, self.headers, self.names)
        )
        return replace(self, lines=lines, headers=headers, names=names)


def feed_paths(spark: SparkSession, landing_dir: str, feed: Feed) -> list[str]:
    """Return the paths of the feed's folder and flat file, omitting any that do not exist."""
    landing = Folder(spark, landing_dir)
    return [
        f"{landing.path}/{n}"
        for n in (feed.name, feed.flat_file)
        if landing.contains(n)
    ]


def flat_file_fingerprint(spark: SparkSession, landing_dir: str, feed: Feed) -> str:
    """Return the flat file's change-detection fingerprint, or an empty string if it is missing."""
    landing = Folder(spark, landing_dir)
    return landing.stamp(feed.flat_file) if landing.contains(feed.flat_file) else ""


def join_file_metadata(
    lines: DataFrame,
    metadata: DataFrame,
    key: list[str],
    metadata_count: int,
    how: str = "left",
) -> DataFrame:
    """Join lines to file or split metadata, broadcasting it if its row count is small enough."""
    return look_up(
        lines,
        broadcast(metadata) if metadata_count <= MAX_BROADCAST_FILES else metadata,
        key,
        how,
    )


def column_positions(header: Column, feed: Feed) -> Column:
    """Return the index of each feed column's first normalized match in the header, or -1."""
    names = transform(header, lambda name: normalize_to_letters(name))
    positions = (
        array_position(names, normalize_to_letters(lit(column)))
        for column in feed.columns
    )
    return array(*((null_as_zero(position) - 1).cast("int") for position in positions))


def missing_columns(positions: Column, feed: Feed) -> Column:
    """Return the sorted names of the columns that ``column_positions`` did not find."""
    names = (
        when(positions[index] < 0, name) for index, name in enumerate(feed.columns)
    )
    return sort_array(array_compact(array(*names)))


def parts_label(file_name: Column | str) -> Column:
    """Build a non-empty, ASCII-only ``file_name`` partition value for a delivery's part files."""
    return concat(url_encode(file_name), lit(".parts"))


def with_split_metadata(text: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their file and split metadata."""
    return text.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_length"),
        col("value").alias("line_text"),
    )


def _describe_splits(scan_df: DataFrame) -> DataFrame:
    """Return each split's file name, arrival time, task and delivery offsets, and any header."""
    path = col("file_id")
    is_first_split = col("split_start") == 0
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    split_stats = scan_df.groupBy(SPLIT_KEY).agg(
        F.min("position").alias("first_position"),
        count("*").alias("line_count"),
        min_by("line_text", when(is_first_split, col("position"))).alias("opening"),
        collect_set("modified")[0].cast("timestamp_ntz").alias("modified"),
    )
    folder = regexp_replace(path, "[^/]+$", "")
    delivery = when(path.rlike(PARTS_FOLDER_PATTERN), folder).otherwise(path)
    data_line_count = col("line_count") - is_first_split.cast("int")
    running_total = F.sum(data_line_count).over(
        Window.partitionBy(delivery).orderBy(path, "split_start")
    )
    first_data_line = coalesce(
        regexp_extract(path, PARTS_FOLDER_PATTERN, 2).try_cast("long"), lit(2)
    )
    return split_stats.select(
        *split_stats.drop("modified").columns,
        _delivery_name(path).alias("file_name"),
        convert_timezone(None, lit("UTC"), "modified").alias("landed_at"),
        (first_data_line + running_total - col("line_count")).alias("first_line"),
    )


def _delivery_name(path: Column) -> Column:
    # The URL-encoded label was escaped twice more: as a partition value and as part of a URI.
    label = _decode_path_part(
        _decode_path_part(regexp_extract(path, PARTS_FOLDER_PATTERN, 1))
    )
    basename = _decode_path_part(substring_index(path, "/", -1))
    return when(path.rlike(PARTS_FOLDER_PATTERN), try_url_decode(label)).otherwise(
        basename
    )


def _decode_path_part(path_part: Column) -> Column:
    return try_url_decode(F.replace(path_part, lit("+"), lit("%2B")))


def _parse_headers(header_lines: DataFrame) -> DataFrame:
    header = header_names(col("line_text"))
    return header_lines.select("file_id", "file_name", header.alias("header"))


def _distinct_file_names(rows: DataFrame) -> DataFrame:
    return rows.select("file_id", "file_name").distinct()


def _is_record() -> Column:
    return (col("line_no") != 1) & (trim("line_text") != "")
