"""Near-duplicate detection using SimHash fingerprints and a distributed Gray-order index.

Fingerprints within Hamming distance ``r`` agree on at least ``k`` of any ``r + k`` bit blocks, so
the index is sharded by the values of every combination of ``k`` blocks and no edge crosses shards.
Spark sorts each shard by Gray rank and splits it into pages, regardless of its size. Spark searches
the index levels above the pages, and joins two pages only if the common bits of each page allow a
match. Each task searches the lower levels and emits just enough edges to connect the matching
fingerprints, rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feedmill.llm.columns import apply_text_udf, quoted, row_key
from feedmill.llm.gray_index import GrayIndex, merge_components
from feedmill.llm.runs import lengths_to_run_ids, concat_ranges, find_run_starts
from feedmill.llm.words import LOWER_CASE, Words
from feedmill.operators.components import find_component_roots
from feedmill.operators.joins import salted_left_join
from feedmill.operators.ranking import add_running_totals
from feedmill.session import get_shuffle_partitions
from feedmill.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

PAGE_SIZE = 2048
MAX_KEY_BLOCKS = 3

# An index node above the page level has up to 2 ** BRANCH_BITS children.
BRANCH_BITS = 4

# Lookup table of the bits of each byte value, least significant first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of its XXH64 shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, including duplicates. A text shorter
    than ``shingle_words`` is a single shingle. A null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprint_batch(texts, shingle_words), text, "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Duplicate
    rows are preserved.
    """
    fingerprints = docs.select(
        "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    return salted_left_join(
        fingerprints,
        _get_component_min(fingerprints, col("doc_id"), max_distance),
        ["fingerprint"],
        spread_by="doc_id",
    ).withColumnRenamed("smallest", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content, so
    the result does not depend on row order. Empty texts form one group.
    """
    key_cols = [
        row_key().alias("doc"),
        compute_fingerprint("text", shingle_words).alias("fingerprint"),
    ]
    fingerprints = materialize(docs.select("doc_id", *key_cols))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    canonical_keys = _get_component_min(fingerprints, sort_key, max_distance).select(
        "smallest.doc"
    )
    canonical_keys = materialize(canonical_keys.distinct())

    tiebreaker = to_json(struct(*map(quoted, docs.drop("text").columns)))
    deduplicated = docs.groupBy(row_key().alias("doc")).agg(
        min_by(struct(*map(quoted, docs.columns)), tiebreaker).alias("row")
    )
    return deduplicated.join(canonical_keys, "doc", "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and contain distinct ``fingerprint`` values.
    """
    masks = _build_shard_masks(fingerprints.count(), max_distance, page_size)
    fingerprint = col("fingerprint")
    shard_keys = array(
        *(xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    ranked = fingerprints.select(
        explode(shard_keys).alias("shard"),
        _compute_gray_rank(fingerprint).alias("rank"),
    )
    pages = materialize(
        ranked.repartitionByRange(get_shuffle_partitions(fingerprints), "shard", "rank")
        .sortWithinPartitions("shard", "rank")
        .mapInArrow(
            lambda batches: (_build_pages(batch, page_size) for batch in batches),
            "shard long, page long, ones long, zeros long, fingerprints array<long>",
        )
    )
    intra_page_searches = pages.select(
        "fingerprints", array().cast("array<long>").alias("visitors")
    )
    return intra_page_searches.union(
        _join_candidate_pages(pages, max_distance)
    ).mapInArrow(
        lambda batches: _search_pages(batches, max_distance), "one long, other long"
    )


def _get_component_min(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum value as ``smallest``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    roots = find_component_roots(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = distinct.join(roots, "fingerprint", "left")
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    component_mins = members.groupBy("root").agg(F.min("own").alias("smallest"))
    labelled = salted_left_join(
        members, component_mins, ["root"], spread_by="fingerprint"
    )
    return labelled.select("fingerprint", "smallest")


def _compute_fingerprint_batch(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    normalized, offsets = words.single_spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids = lengths_to_run_ids(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    byte_slices = map(
        slice,
        offsets[shingle_starts].data,
        (offsets[shingle_starts + widths[text_ids]] - 1).data,
    )
    hashes = map(
        xxh64_intdigest, map(normalized.__getitem__, byte_slices), repeat(HASH_SEED)
    )
    hashes = np.fromiter(hashes, "<u8", len(shingle_starts))

    # Counting byte values first takes 8 passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_shard_masks(count: int, max_distance: int, page_size: int) -> list[int]:
    """Build shard key masks such that every matching pair is equal under at least one mask.

    The masks are sized for about one page per shard.
    """
    if not 0 <= max_distance < 64 - MAX_KEY_BLOCKS:
        raise ValueError(f"max_distance must lie between 0 and {63 - MAX_KEY_BLOCKS}")
    key_blocks = 1
    while (
        key_blocks < MAX_KEY_BLOCKS
        and count >> 64 * key_blocks // (key_blocks + max_distance) > page_size
    ):
        key_blocks += 1
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    block_masks = [
        block.sum() for block in np.array_split(bits, key_blocks + max_distance)
    ]
    return [
        int(np.sum(subset).view(np.int64))
        for subset in combinations(block_masks, key_blocks)
    ]


def _compute_gray_rank(code: Column) -> Column:
    """Convert a Gray code to its rank with a prefix XOR from the most significant bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _build_pages(batch: pa.RecordBatch, page_size: int) -> pa.RecordBatch:
    shard = batch["shard"].to_numpy()
    rank = batch["rank"].to_numpy()
    codes = rank ^ (rank.view(np.uint64) >> 1).view(np.int64)
    page_starts = find_run_starts(shard, np.arange(len(shard)) // page_size)
    return pa.record_batch(
        {
            "shard": shard[page_starts],
            "page": rank[page_starts],
            "ones": np.bitwise_and.reduceat(codes, page_starts),
            "zeros": np.bitwise_and.reduceat(~codes, page_starts),
            "fingerprints": pa.ListArray.from_arrays(
                np.append(page_starts, len(codes)), codes
            ),
        }
    )


def _join_candidate_pages(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair a page's ``fingerprints`` with those of each later candidate page, as ``visitors``."""
    headers = pages.drop("fingerprints")
    headers = add_running_totals(
        headers, [col("page")], {"node": lit(1)}, within=["shard"]
    )
    headers = materialize(
        headers.filter("node_overall > 1").withColumn("node", col("node") - 1)
    )
    contents = pages.join(headers, ["shard", "page"]).select(
        "shard", "node", "fingerprints"
    )
    return (
        _find_candidate_page_pairs(headers, max_distance)
        .join(contents.toDF("shard", "one", "fingerprints"), ["shard", "one"])
        .join(contents.toDF("shard", "other", "visitors"), ["shard", "other"])
        .select("fingerprints", "visitors")
    )


def _find_candidate_page_pairs(headers: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs (``shard``, ``one``, ``other``) whose common bits allow a match.

    ``headers`` numbers each shard's pages as ``node``, with the ``ones`` and ``zeros`` common to
    all fingerprints in a page. Node pairs are expanded from the root, and their subtrees are pruned
    once the distance lower bound exceeds ``max_distance``. Every join key includes the node, so a
    skewed shard is spread across all tasks.
    """
    max_node = headers.agg(F.max("node")).first()[0] or 0
    min_distance = expr("bit_count(one_ones & other_zeros | one_zeros & other_ones)")
    pairs = headers.filter("node = 0").selectExpr(
        "shard", "node AS one", "node AS other"
    )
    for shift in reversed(range(0, max_node.bit_length(), BRANCH_BITS)):
        level = headers.groupBy("shard", shiftright("node", shift))
        level = level.agg(bit_and("ones"), bit_and("zeros"))
        for side in ("one", "other"):
            first_child = shiftleft(side, BRANCH_BITS)
            children = explode(sequence(first_child, first_child + 2**BRANCH_BITS - 1))
            nodes = level.toDF("shard", side, f"{side}_ones", f"{side}_zeros")
            pairs = pairs.withColumn(side, children).join(nodes, ["shard", side])
        pairs = (
            pairs.filter((col("one") <= col("other")) & (min_distance <= max_distance))
            .select("shard", "one", "other")
            .repartition(get_shuffle_partitions(headers), "shard", "one")
        )
    return pairs.filter("one < other")


def _search_pages(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each page with its ``visitors``, or with its own fingerprints if that list is empty."""
    for batch in batches:
        cumulative_sizes = np.cumsum(
            sum(pc.list_value_length(column).to_numpy() for column in batch.columns)
        )
        bounds = [
            *find_run_starts(cumulative_sizes >> 16).tolist(),
            len(cumulative_sizes),
        ]
        for chunk in map(slice, bounds, bounds[1:]):
            yield _link_matches(
                batch["fingerprints"][chunk], batch["visitors"][chunk], radius
            )


def _link_matches(pages: pa.Array, probes: pa.Array, radius: int) -> pa.RecordBatch:
    page_sizes, probe_counts = (
        pc.list_value_length(lists).to_numpy() for lists in (pages, probes)
    )
    page_codes, probe_codes = (
        lists.flatten().to_numpy().view(np.uint64) for lists in (pages, probes)
    )
    self_join_indices = np.flatnonzero(np.repeat(probe_counts == 0, page_sizes))
    queries = np.concatenate([page_codes[self_join_indices], probe_codes])
    page_ids = np.concatenate(
        [
            lengths_to_run_ids(page_sizes)[self_join_indices],
            lengths_to_run_ids(probe_counts),
        ]
    )
    start_after = np.concatenate([self_join_indices, np.full(len(probe_codes), -1)])

    codes, code_ids = np.unique(
        np.concatenate([page_codes, queries]), return_inverse=True
    )
    roots = np.arange(len(codes))
    for query, leaf in GrayIndex(page_codes, page_sizes).search(
        queries, page_ids, start_after, radius
    ):
        roots = merge_components(
            roots, code_ids[len(page_codes) + query], code_ids[leaf]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    codes = codes.view(np.int64)
    return pa.record_batch({"one": codes[non_roots], "other": codes[roots[non_roots]]})
