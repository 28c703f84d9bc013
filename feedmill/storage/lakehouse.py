"""Namespaces and storage locations for the Bronze, Silver and Gold layers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import run_concurrently
from feedmill.storage.files import Folder
from feedmill.storage.scratch import scratch_folder, scratch_scope
from feedmill.storage.table import Table, Tags

LAYERS = ("bronze", "silver", "gold")

# Maps each table name in a layer to the function that builds its DataFrame.
Builders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class Namespace:
    """A catalog database whose tables are stored under ``path``; created on first write."""

    spark: SparkSession
    name: str
    path: str

    def table(self, name: str) -> Table:
        return Table(self.spark, self.name, name, self.path)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def tables(self) -> list[Table]:
        """Return the tables that have a committed version, sorted by name."""
        candidates = map(self.table, Folder(self.spark, self.path).names())
        return [table for table in candidates if table.current()]

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read back the new version."""
        table = self.table(name)
        return table.read(table.overwrite(df, partition_by=partition_by).number)

    def rebuild(
        self,
        builders: Builders,
        tags: Tags | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite several independent tables concurrently."""

        def overwrite(name: str) -> None:
            with scratch_scope():
                self.table(name).overwrite(
                    builders[name](), tags, (partition_by or {}).get(name)
                )

        run_concurrently(self.spark, [partial(overwrite, name) for name in builders])


@dataclass(frozen=True)
class Lakehouse:
    """The Bronze, Silver and Gold namespaces of one deployment."""

    bronze: Namespace
    silver: Namespace
    gold: Namespace

    @classmethod
    def at(cls, spark: SparkSession, root: str, prefix: str = "retail") -> Self:
        """Return a lakehouse with namespaces ``<prefix>_<layer>`` stored in ``<root>/<layer>``."""
        return cls(
            *(
                Namespace(spark, f"{prefix}_{layer}", f"{root}/{layer}")
                for layer in LAYERS
            )
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in scratch space with unique namespace names."""
        return cls.at(spark, scratch_folder(spark).path, f"feedmill_{uuid4().hex[:12]}")

    def layer(self, name: str) -> Namespace:
        if name not in LAYERS:
            raise ValueError(f"the layer must be one of {LAYERS}, not {name!r}")
        return getattr(self, name)

    def publish(self) -> None:
        """Register every stored table for SQL access in a session whose catalog is missing them."""
        for layer in LAYERS:
            for table in self.layer(layer).tables():
                table.publish()
