"""Find and remove duplicate passages in a corpus using fixed-block anchors.

Every occurrence of a repeat of at least ``2b - 1`` words contains a full block of ``b`` words that
starts at a multiple of ``b``. The search therefore has two stages:

1. Index only these non-overlapping blocks, with their locations. Every rolling window of ``b``
   words probes the index with just a four-byte key; a block matched by another window is a hit.
2. Extend each hit left and right into every window of the minimum repeat length that contains it.
   Windows that also occur elsewhere are merged into maximal spans; false positives are discarded.

Both stages detect duplicate keys without generating pairs of occurrences. Each chunk of text
resolves its duplicates locally and emits each key once, so even a passage in a third of all
documents does not create a hot key. Extended windows are compared by 128-bit digests of their
words to avoid shuffling their text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, length

from feedmill.llm.columns import (
    row_key,
    build_struct_array,
    get_unique_column_name,
    encode_utf8,
)
from feedmill.llm.runs import (
    combine_hashes,
    build_span_mask,
    lengths_to_run_ids,
    compute_rolling_hashes,
    find_run_starts,
    sum_runs,
)
from feedmill.llm.words import Words, iter_chunked_batches, iter_chunk_slices
from feedmill.session import get_shuffle_partitions
from feedmill.storage.scratch import materialize_and_clean_shuffle

MIN_WORDS = 35

# Bytes of input text per shard, and per chunk that a task deduplicates before the shuffle.
SHARD_BYTES = 12 * 2**20
REDUCED_BYTES = 3 * 2**20

# Maximum number of shuffle partitions. A task with several shards processes them sequentially.
MOST_TASKS = 100_000

# Location of a hashed window: its document's row key and the position of its first word.
LOCATION_DTYPE = np.dtype([("doc", "<u8", 2), ("position", "<i4")])
PROBE_KEY = np.dtype("<u4")
EXTENSION_KEY = np.dtype("S16")


class HashedWindows(NamedTuple):
    """Hashed windows. The first ``len(places)`` are checked for duplicates; the rest only probe.

    Each window's digest provides a route, which selects a shard, and the key sent to that shard.
    """

    digests: np.ndarray
    routes: np.ndarray
    keys: np.ndarray
    places: np.ndarray


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (exclusive, in words) per maximal repeated span."""
    with_spans = _with_spans(
        docs.select("doc_id", "text"), "spans", min_words, shard_bytes
    )
    return with_spans.select("doc_id", inline("spans"))


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. Repeats are detected on the original
    input and all occurrences are removed, including those within one document. Adds ``n_words``
    (before removal) and ``n_removed``. The remaining text keeps its whitespace; nulls and texts
    without repeats are unchanged. Every row is a document regardless of its id, so duplicate rows
    count as repeats of each other. Other columns pass through, and empty input gives empty output.

    Each task matches the keys for ``shard_bytes`` of text at a time and uses up to 15 times that
    much memory, regardless of corpus size.
    """

    @arrow_udf("struct<text: binary, n_words: long, n_removed: long>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk].to_pylist(), spans[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so a downstream filter on the counts does not evaluate it twice.
    temp_col = get_unique_column_name(docs, "spans")
    result = remove_spans_udf.asNondeterministic()(encode_utf8("text"), col(temp_col))
    fields = {name: col(temp_col)[name] for name in ("text", "n_words", "n_removed")}
    fields["text"] = coalesce(fields["text"].cast("string"), "text")
    with_spans = _with_spans(docs, temp_col, min_words, shard_bytes)
    return with_spans.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def _with_spans(
    docs: DataFrame, name: str, min_words: int, shard_bytes: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    block = (min_words + 1) // 2
    texts = docs.select(row_key().alias("doc"), encode_utf8("text").alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    shards = max(get_shuffle_partitions(docs), -(-total_bytes // shard_bytes))

    hits = _find_duplicate_windows(
        texts, partial(_hash_blocks_and_probes, block), block, PROBE_KEY, shards
    )
    candidates = texts.join(materialize_and_clean_shuffle(hits), "doc")
    hash_candidates = partial(_hash_candidate_windows, block, min_words)
    join_key = get_unique_column_name(docs, "doc")
    spans = _find_duplicate_windows(
        candidates, hash_candidates, min_words, EXTENSION_KEY, shards
    )
    spans = materialize_and_clean_shuffle(spans.toDF(join_key, name))
    return docs.join(spans, row_key() == col(join_key), "left").drop(join_key)


def _hash_blocks_and_probes(block: int, batch: pa.RecordBatch) -> HashedWindows:
    words = Words(batch["text"].to_pylist())
    starts = words.window_starts(block)
    is_aligned = (starts - words.bounds[words.text_of(starts)]) % block == 0
    ordered_starts = np.concatenate([starts[is_aligned], starts[~is_aligned]])
    hashes = compute_rolling_hashes(words.hashes(), block)[ordered_starts]
    locations = _build_locations(batch, words, starts[is_aligned])
    return HashedWindows(hashes, hashes >> 32, hashes.astype(PROBE_KEY), locations)


def _hash_candidate_windows(
    block: int, min_words: int, batch: pa.RecordBatch
) -> HashedWindows:
    """Hash every window of ``min_words`` words that contains a matched block from ``spans``."""
    words = Words(batch["text"].to_pylist())
    text_index, start, end = _resolve_span_offsets(batch["spans"], words)
    min_start = np.maximum(start + block - min_words, words.bounds[text_index])
    max_start = np.minimum(end - block, words.bounds[text_index + 1] - min_words)
    starts = np.flatnonzero(
        build_span_mask(len(words), min_start, np.maximum(max_start + 1, min_start))
    )
    hashes = words.hashes()
    digest_halves = [
        compute_rolling_hashes(h, min_words)[starts]
        for h in (hashes, combine_hashes(hashes, hashes))
    ]
    digests = np.stack(digest_halves, axis=1).view(EXTENSION_KEY).ravel()
    return HashedWindows(
        digests, digest_halves[0] >> 32, digests, _build_locations(batch, words, starts)
    )


def _build_locations(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> np.ndarray:
    text_index = words.text_of(starts)
    locations = np.empty(len(starts), LOCATION_DTYPE)
    locations["doc"] = _unpack_binary(batch["doc"], np.uint64).reshape(-1, 2)[
        text_index
    ]
    locations["position"] = starts - words.bounds[text_index]
    return locations


def _find_duplicate_windows(
    texts: DataFrame,
    hash_windows: Callable[[pa.RecordBatch], HashedWindows],
    width: int,
    key_type: np.dtype,
    shards: int,
) -> DataFrame:
    """Return ``spans`` per ``doc``, covering indexed ``width``-word windows with duplicate keys.

    Keys are shuffled to their shard, then matched locations are shuffled to their document's shard.
    Both shuffles use packed arrays, one per sender and shard.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches, REDUCED_BYTES):
            yield _build_lookup_requests(hash_windows(batch), shards)

    request_schema = (
        "shard int, indexed binary, places binary, probes binary, found binary"
    )
    requests = texts.mapInArrow(emit_requests, request_schema)
    matches = _map_shards(
        requests,
        shards,
        partial(_process_lookup_requests, key_type, shards),
        "shard int, found binary",
    )
    spans_schema = "doc binary, spans array<struct<start int, end int>>"
    return _map_shards(matches, shards, partial(_merge_windows, width), spans_schema)


def _map_shards(
    messages: DataFrame,
    shards: int,
    handler: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Stream each shard's messages through ``handler``, distributing shards evenly across tasks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
            )
        )
        for _, shard_batches in groupby(
            parts, key=lambda part: part["shard"][0].as_py()
        ):
            yield from handler(shard_batches)

    n_partitions = min(shards, MOST_TASKS)
    partitioned = messages.repartitionById(n_partitions, col("shard") % n_partitions)
    sorted_by_shard = (
        partitioned
        if n_partitions == shards
        else partitioned.sortWithinPartitions("shard")
    )
    return sorted_by_shard.mapInArrow(process_partition, output_schema)


def _build_lookup_requests(windows: HashedWindows, shards: int) -> pa.RecordBatch:
    """Build requests with a chunk's distinct keys and the locations of its local duplicates."""
    is_probe, is_duplicate = _flag_first_and_duplicate_keys(windows.digests)
    unresolved = np.flatnonzero(~is_duplicate[: len(windows.places)])
    is_probe[unresolved] = False
    local_matches = windows.places[is_duplicate[: len(windows.places)]]
    return _build_shard_messages(
        shards,
        indexed=(windows.keys[unresolved], windows.routes[unresolved]),
        places=(windows.places[unresolved], windows.routes[unresolved]),
        probes=(windows.keys[is_probe], windows.routes[is_probe]),
        found=(local_matches, local_matches["doc"][:, 0]),
    )


def _build_shard_messages(
    shards: int, **payloads: tuple[np.ndarray, np.ndarray]
) -> pa.RecordBatch:
    """Pack named ``(values, routes)`` pairs into one row per non-empty destination shard."""
    shard_ids = {
        name: (routes % shards).astype(np.min_scalar_type(shards))
        for name, (_, routes) in payloads.items()
    }
    used_shards = np.unique(np.concatenate(list(shard_ids.values())))
    columns = {"shard": used_shards.astype(np.int32)}
    for name, (values, _) in payloads.items():
        order = np.argsort(shard_ids[name], kind="stable")
        offsets = (
            np.append(shard_ids[name][order].searchsorted(used_shards), len(order))
            * values.itemsize
        )
        buffers = map(
            pa.py_buffer, [offsets.astype(np.int32), values[order].view(np.uint8)]
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(used_shards), [None, *buffers]
        )
    return pa.record_batch(columns)


def _flag_first_and_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each key and for all occurrences of duplicate keys."""
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
    is_first = np.ones(len(keys), bool)
    is_duplicate = np.zeros(len(keys), bool)
    is_first[order[duplicate_indices]] = False
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices - 1]
    ] = True
    return is_first, is_duplicate


def _process_lookup_requests(
    key_type: np.dtype, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe a shard's index as requests arrive, keeping only distinct keys in memory."""
    seen = indexed = np.empty(0, key_type)
    locations = np.empty(0, LOCATION_DTYPE)
    for batch in _coalesce_batches(batches):
        new_keys = _unpack_binary(batch["indexed"], key_type)
        indexed = np.concatenate([indexed, new_keys])
        locations = np.concatenate(
            [locations, _unpack_binary(batch["places"], LOCATION_DTYPE)]
        )
        seen = np.concatenate(
            [seen, new_keys, _unpack_binary(batch["probes"], key_type)]
        )
        seen.sort()
        duplicate_indices = np.flatnonzero(seen[1:] == seen[:-1])
        duplicates = seen[duplicate_indices]
        is_hit = duplicates.searchsorted(indexed, "right") > duplicates.searchsorted(
            indexed
        )
        matches = np.concatenate(
            [locations[is_hit], _unpack_binary(batch["found"], LOCATION_DTYPE)]
        )
        yield _build_shard_messages(shards, found=(matches, matches["doc"][:, 0]))
        seen = np.delete(seen, duplicate_indices)
        indexed = indexed[~is_hit]
        locations = locations[~is_hit]


def _merge_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent matched windows into spans."""
    locations = np.empty(0, LOCATION_DTYPE)
    for batch in _coalesce_batches(batches):
        locations = np.concatenate(
            [locations, _unpack_binary(batch["found"], LOCATION_DTYPE)]
        )
        locations = locations[np.lexsort([locations["position"], *locations["doc"].T])]
        locations = locations[
            find_run_starts(*locations["doc"].T, locations["position"])
        ]
    starts = locations["position"]
    first_indices = find_run_starts(
        *locations["doc"].T, np.cumsum(np.diff(starts, prepend=0) > width)
    )
    last_indices = np.append(first_indices, len(starts))[1:] - 1
    spans = build_struct_array(
        start=starts[first_indices], end=starts[last_indices] + width
    )
    doc_keys = locations["doc"][first_indices]
    doc_offsets = find_run_starts(*doc_keys.T)
    yield pa.record_batch(
        {
            "doc": pa.array(map(bytes, doc_keys[doc_offsets]), pa.binary()),
            "spans": pa.ListArray.from_arrays(
                np.append(doc_offsets, len(doc_keys)), spans
            ),
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to avoid re-sorting a shard's state for every input batch."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) > SHARD_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _unpack_binary(packed: pa.Array, dtype) -> np.ndarray:
    """View a binary column's concatenated values as a NumPy array of ``dtype``."""
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset :]
    return np.frombuffer(packed.buffers()[2][offsets[0] : offsets[len(packed)]], dtype)


def _resolve_span_offsets(spans: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    """Return each span's text index, and its start and end as batch-wide word offsets."""
    text_index = lengths_to_run_ids(pc.list_value_length(spans).fill_null(0).to_numpy())
    return text_index, *(
        words.bounds[text_index] + field.to_numpy()
        for field in spans.flatten().flatten()
    )


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has no spans) and its word counts."""
    words = Words(texts)
    text_index, start, end = _resolve_span_offsets(spans, words)
    span_bounds = np.searchsorted(text_index, range(len(texts) + 1))

    # Remove each span together with its trailing whitespace.
    text_start = words.text_starts[text_index]
    text_end = words.text_starts[text_index + 1] - 1
    byte_starts = (words.starts[start] - text_start).tolist()
    next_word_start = np.append(words.starts, words.text_starts[-1])[end]
    byte_ends = (np.minimum(next_word_start, text_end) - text_start).tolist()
    cleaned = [None] * len(texts)
    for i in np.unique(text_index).tolist():
        span_slice = slice(span_bounds[i], span_bounds[i + 1])
        parts = map(
            slice, [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
        )
        cleaned[i] = b"".join(texts[i][part] for part in parts)
    n_removed = sum_runs(end - start, span_bounds)
    return build_struct_array(
        text=pa.array(cleaned, pa.binary()), n_words=words.counts, n_removed=n_removed
    )
