"""Parquet I/O for large, narrow tables that take about 20 times their file size in memory."""

import re
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedmill.session import copy_session, bind_to_session

SPLIT_BYTES = 16 * 2**20

# Scale the file open cost with the split size so a task still reads as many small files.
SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
}


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer with row groups small enough for ``read_with_small_splits``."""
    return df.write.option("compression", "zstd").option(
        "parquet.block.size", SPLIT_BYTES // 2
    )


def read_with_small_splits(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet in splits of at most ``SPLIT_BYTES`` per task, regardless of file size.

    Deduplication and partitioned writes sort a task's entire input, and Spark's default split
    holds over ten million sales rows. A scan uses the split settings of the session that created
    it, so it is created in a separate session to leave the caller's configuration unchanged.
    """
    settings = spark._jsparkSession.conf().getAll().toString()
    scan_df = _get_scan_session(spark, settings).read.schema(schema).parquet(*paths)
    return bind_to_session(spark, scan_df)


@lru_cache(maxsize=8)
def _get_scan_session(spark: SparkSession, _settings: str) -> SparkSession:
    """Return a copy of the session with small splits, cached per session and configuration."""
    session = copy_session(spark)
    for key, max_bytes in SCAN_BYTES.items():
        session.conf.set(key, min(_parse_byte_size(session.conf.get(key)), max_bytes))
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
