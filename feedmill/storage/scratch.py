"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import bind_to_session, session_settings, scale_shuffle_partitions
from feedmill.storage.files import TemporaryFolder
from feedmill.storage.parquet import compact_writer, read_with_small_splits

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint folder; only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(folder.close)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit; use for jobs that persist all their output."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to a scratch Parquet table and read it back.

    Like ``checkpoint``, this truncates the lineage. It also enables column pruning on later reads
    and gives the planner an accurate size for choosing between a broadcast and a shuffle.
    """
    path = f"{scratch_folder(df.sparkSession).path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize a large, narrow DataFrame with zstd and read it back in small splits."""
    path = f"{scratch_folder(df.sparkSession).path}/rows"
    compact_writer(df).parquet(path)
    return read_with_small_splits(df.sparkSession, df.schema, path)


def scale_report_shuffle(df: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Apply ``scale_shuffle_partitions`` to a small result, keeping it in the caller's session.

    The result is materialized only if the shuffle partition count was increased.
    """
    scaled_df = scale_shuffle_partitions(df, *inputs)
    return (
        df
        if scaled_df is df
        else bind_to_session(df.sparkSession, materialize(scaled_df))
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a small result of large shuffles and delete the shuffle files immediately.

    Spark would otherwise keep shuffle files until their plan is garbage-collected.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df)
