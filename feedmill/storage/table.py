"""Parquet tables with atomic commits and version history.

Every write goes to a new folder. A small version record listing the table's folders is committed
only after Spark finishes the write, so a failed job leaves the previous version readable.
A read is always a plain scan of those folders. Concurrent writers to a table are not supported.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from feedmill.functions.dates import utc_now
from feedmill.session import session_settings
from feedmill.storage.files import Folder
from feedmill.storage.journal import Journal
from feedmill.storage.parquet import compact_writer, read_with_small_splits

log = logging.getLogger(__name__)

Tags = Mapping[str, str | int]

PARTITION = "partition"


class SchemaMismatch(ValueError):
    """Raised when incoming columns or types do not match the table's schema."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``base`` is the version number of the latest overwrite or restore."""

    number: int
    base: int
    schema: dict
    partition_by: str | None
    folders: list[str]
    tags: dict = field(default_factory=dict)
    operation: str = ""
    written_at: str = ""

    @property
    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table, exposed in SQL as ``<namespace>.<name>``.

    Writes accept ``tags``: metadata committed atomically with the data, which lets a restarted
    job detect work it has already committed.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, namespace_path: str
    ):
        self.spark = spark
        self.namespace = namespace
        self.name = name
        self.path = f"{namespace_path}/{name}"
        self.data = Folder(spark, f"{self.path}/data")
        self.versions = Journal(spark, f"{self.path}/versions")
        self._namespace_path = namespace_path

    def current(self) -> Version | None:
        record = self.versions.latest()
        return Version(**record) if record else None

    def version(self, number: int | None = None) -> Version:
        state = self.current() if number is None else Version(**self.versions[number])
        if state is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return state

    def tags(self) -> Tags:
        current = self.current()
        return current.tags if current else {}

    def history(self) -> list[Version]:
        return [Version(**record) for record in self.versions]

    def read(
        self, version: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot isolated from later writes; ``only`` limits the partitions read."""
        state = self.version(version)
        folders = (
            folder
            for folder in state.folders
            if only is None or _parse_partition_value(folder) in only
        )
        return self._scan(folders, state)

    def read_changes(
        self, since: int, version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added and removed after ``since``, up to and including ``version``.

        Return None if the table was overwritten or restored in that range.
        """
        end_state = self.version(version)
        if since < end_state.base:
            return None
        added, removed = set(), set()
        for before, after in pairwise(map(self.version, range(since, version + 1))):
            if after.operation != "compact":
                added |= set(after.folders) - set(before.folders)
                removed |= set(before.folders) - set(after.folders)
        return self._scan(added - removed, end_state), self._scan(
            removed - added, end_state
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition values of ``df``; every scheme has a bounded partition count."""
        partitions_df = df.selectExpr(
            f"string({self.version().partition_by or repr('')})"
        ).distinct()
        return {value for (value,) in partitions_df.collect()}

    def create(self, schema: StructType) -> None:
        """Create and publish an empty table if it does not exist."""
        if self.current() is None:
            self.clear(schema)

    def clear(
        self,
        schema: StructType,
        tags: Tags | None = None,
        partition_by: str | None = None,
    ) -> Version:
        return self._commit(self._blank(schema, partition_by), "overwrite", tags)

    def overwrite(
        self, df: DataFrame, tags: Tags | None = None, partition_by: str | None = None
    ) -> Version:
        """Replace the table's data, schema, tags and partitioning (see ``partitioning``)."""
        state = self._blank(df.schema, partition_by)
        return self._commit(
            replace(state, folders=self._write(df, state)), "overwrite", tags
        )

    def append(self, df: DataFrame, tags: Tags | None = None) -> Version:
        """Append rows, which must match the table's column names and types."""
        return (
            self.replace((), df, tags) if self.current() else self.overwrite(df, tags)
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        tags: Tags | None = None,
        retained_df: DataFrame | None = None,
    ) -> Version:
        """Atomically drop ``partitions`` and add ``df``, whose rows may belong to any partition.

        ``retained_df`` holds rows read from the dropped partitions that should be kept. They are
        already grouped by partition, so they are rewritten without a shuffle.
        """
        state = self.version()
        expected = {
            column.name: column.dataType.simpleString() for column in state.row_type
        }
        for input_df in (df, retained_df):
            if input_df is not None and dict(input_df.dtypes) != expected:
                raise SchemaMismatch(
                    f"{self.name} has {expected}, not {dict(input_df.dtypes)}"
                )
        unchanged_folders = [
            folder
            for folder in state.folders
            if _parse_partition_value(folder) not in partitions
        ]
        new_folders = self._write(df, state, retained_df)
        state = replace(
            state, number=state.number + 1, folders=unchanged_folders + new_folders
        )
        return self._commit(state, "replace" if partitions else "append", tags)

    def compact(self) -> Version:
        """Compact the small files left by repeated appends, without changing the data."""
        state = self.version()
        folders = self._write(self.read(state.number).hint("rebalance"), state)
        return self._commit(
            replace(state, number=state.number + 1, folders=folders), "compact", {}
        )

    def restore(self, version: int) -> Version:
        """Restore an earlier version by committing it as a new version; no data is copied."""
        self.read(version)  # Fails if the version's files have been deleted.
        next_version = len(self.versions)
        state = replace(self.version(version), number=next_version, base=next_version)
        return self._commit(state, f"restore {version}", None)

    def publish(self) -> None:
        """Create the namespace if it is missing and point the view at the latest version."""
        state = self.version()
        columns = [f"`{name}`" for name in state.row_type.names]
        source = f"FROM parquet.`{self.data.path}/{{{','.join(state.folders)}}}`"
        if not state.folders:
            types = (column.dataType.simpleString() for column in state.row_type)
            columns = map("CAST(NULL AS {}) AS {}".format, types, columns)
            source = "WHERE false"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION :location",
            {"location": Folder(self.spark, self._namespace_path).path},
        )
        view = f"`{self.namespace}`.`{self.name}`"
        with self._listing_folders():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} {source}"
            )

    def _blank(self, schema: StructType, partition_by: str | None) -> Version:
        next_version = len(self.versions)
        return Version(next_version, next_version, schema.jsonValue(), partition_by, [])

    def _write(
        self, df: DataFrame, state: Version, retained_df: DataFrame | None = None
    ) -> list[str]:
        name = self.data.new_name()
        folder = Folder(self.spark, f"{self.data.path}/{name}")
        if state.partition_by is None:
            df = df if retained_df is None else retained_df.unionByName(df)
            compact_writer(df).parquet(folder.path)
            return [name]
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        output_df = df.withColumn(PARTITION, expr(state.partition_by)).hint(
            "rebalance", PARTITION
        )
        if retained_df is not None:
            output_df = retained_df.withColumn(
                PARTITION, expr(state.partition_by)
            ).unionByName(output_df)
        compact_writer(output_df).partitionBy(PARTITION).parquet(folder.path)
        return [
            f"{name}/{entry}" for entry in folder.names() if entry.startswith(PARTITION)
        ]

    def _scan(self, folders: Iterable[str], state: Version) -> DataFrame:
        paths = sorted(f"{self.data.path}/{folder}" for folder in folders)
        with self._listing_folders():
            return read_with_small_splits(self.spark, state.row_type, *paths)

    def _listing_folders(self) -> AbstractContextManager:
        """Limit partition discovery to one task per core instead of one per folder."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        return session_settings(self.spark, {conf_key: parallelism})

    def _commit(self, state: Version, operation: str, tags: Tags | None) -> Version:
        all_tags = {**state.tags, **(tags or {})}
        state = replace(
            state, operation=operation, tags=all_tags, written_at=utc_now().isoformat()
        )
        self.versions.add(state.number, asdict(state))
        self.publish()
        log.info(
            "%s of %s.%s gave version %d",
            operation,
            self.namespace,
            self.name,
            state.number,
        )
        return state


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
