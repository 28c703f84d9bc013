"""Spark session setup and helpers for running jobs on a caller-owned session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import reduce
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target maximum number of input rows per shuffle partition.
ROWS_PER_PARTITION_SETTING = "spark.feedmill.rowsPerShufflePartition"

# When set, adaptive query execution (AQE) uses this instead of spark.sql.shuffle.partitions.
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Concurrent jobs share one session, so changes to its settings must be serialized.
_settings_lock = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, leaving master and sizing to spark-submit."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("feedmill")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def copy_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, which can be changed without affecting other jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set at runtime and already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` via a union, which inherits the session of its left side."""
    return spark.range(0).drop("id").limit(0).unionByName(df, allowMissingColumns=True)


def scale_shuffle_partitions(df: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Scale the shuffle partitions for writing ``df`` to the size of its materialized ``inputs``.

    With a fixed partition count, the data each task sorts after a shuffle grows with the input.
    Repartitioning would also bound it, but would prevent map-side aggregation. So if the session
    has too few shuffle partitions, ``df`` is bound to a copy of the session that has more.
    """
    spark = df.sparkSession
    row_count = reduce(DataFrame.union, (source.select() for source in inputs)).count()
    num_partitions = (
        row_count // int(spark.conf.get(ROWS_PER_PARTITION_SETTING, "500000")) + 1
    )
    if num_partitions <= int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or get_shuffle_partitions(df)
    ):
        return df
    scaled_session = copy_session(spark)
    for name in ("spark.sql.shuffle.partitions", INITIAL_PARTITIONS_SETTING):
        scaled_session.conf.set(name, num_partitions)
    return bind_to_session(scaled_session, df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for repartitioning small, compute-heavy data.

    AQE sizes partitions by bytes and would otherwise coalesce such rows into a single task.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses every core and stays within ``rows_per_task``.

    ``df`` is counted, so it should be materialized.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, df.count() // rows_per_task + 1)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so each can use cores the others leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
