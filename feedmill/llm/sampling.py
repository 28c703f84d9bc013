"""Deterministic sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def sample_bottom_k(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the rows with the ``k`` smallest hashes. Ties may yield more than ``k`` rows.

    Only the hashes are sorted, so wide rows are filtered without being sorted or shuffled.
    """
    smallest_hashes = df.select(hash_col.alias("hash")).orderBy("hash").limit(k)
    return df.filter(hash_col <= lit(smallest_hashes.agg(F.max("hash")).first()[0]))
