"""Prune a large table to the rows that may match a batch, without shuffling the table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.storage.scratch import materialize_compact

# Eight-byte key hashes can be broadcast even when the batch itself is far too large.
MAX_BROADCAST_HASHES = 10_000_000

# Larger hash sets use a Bloom filter; each 64-bit word costs as much to broadcast as one hash.
MAX_LISTED_HASHES = 1_000_000
BITS_PER_HASH = 4

# The false positive rate is about 0.5% at 4 hashes per word, and over 50% at 32.
USUAL_PER_WORD, MOST_PER_WORD = 4, 32

HASH_COLUMN = "_batch_hash"


def key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(xxhash64(*key).alias(HASH_COLUMN))


def find_duplicate_hashes(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the ``key_hashes`` that occur more than once across ``dfs``, shuffling only hashes."""
    counts = (
        union_by_name(key_hashes(df, key) for df in dfs).groupBy(HASH_COLUMN).count()
    )
    return counts.filter(col("count") > 1).select(HASH_COLUMN)


def split_by_hashes(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches for the materialized ``hashes``.

    Rows with equal keys stay together. False positives increase with the number of hashes. If the
    hashes would saturate the largest broadcastable Bloom filter, every row is a candidate.
    """
    num_hashes = hashes.count()
    if num_hashes > MAX_BROADCAST_HASHES * MOST_PER_WORD:
        return rows, rows.limit(0)
    if num_hashes == 0:
        return rows.limit(0), rows
    if num_hashes > min(MAX_LISTED_HASHES, MAX_BROADCAST_HASHES):
        words = min(num_hashes // USUAL_PER_WORD + 1, MAX_BROADCAST_HASHES)
        return _split_by_bloom_filter(rows, hashes, key, words)
    broadcast_hashes = broadcast(hashes)
    condition = xxhash64(*key) == col(HASH_COLUMN)
    return rows.join(broadcast_hashes, condition, "semi"), rows.join(
        broadcast_hashes, condition, "anti"
    )


def find_candidate_matches(
    batch: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all table rows whose key is in the materialized batch, plus any false positives."""
    return split_by_hashes(table, key_hashes(batch, key), key)[0]


def exclude_matching_keys(
    batch: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the table rows whose key is not in the materialized batch (null-safe)."""
    candidates, unmatched = split_by_hashes(table, key_hashes(batch, key), key)
    return unmatched.unionByName(
        join_nulls_equal(candidates, batch.select(*key), key, "anti")
    )


def _split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Implement ``split_by_hashes`` with a Bloom filter where each hash sets bits in one word."""
    word_index, mask = _bloom_word_and_mask(col(HASH_COLUMN), words)
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(xxhash64(*key), words)
    probed = rows.join(
        broadcast(materialize_compact(bloom_filter)), word_index == col("_word"), "left"
    )
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(is_candidate)
    unmatched = probed.filter(~is_candidate)
    return candidates.drop("_word", "_bits"), unmatched.drop("_word", "_bits")


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and a bit mask derived from its high bits."""
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_HASH)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return pmod(key_hash, lit(words)), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
