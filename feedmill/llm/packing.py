"""Pack tokenised documents into fixed-length training sequences using minimum bin slack.

Packing depends only on piece lengths, so it is planned from a length histogram, which has at most
one row per possible length regardless of corpus size. Each sequence starts with the longest
remaining piece, and a bitset subset-sum solver finds the multiset of other lengths that fills it
closest to capacity (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
That pattern is reused while enough pieces remain. Spark then numbers the pieces of each length and
joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.columns import quoted, encode_utf8
from feedmill.llm.encoding import Encoder, load_vocabulary
from feedmill.llm.runs import lengths_to_bounds, lengths_to_run_ids, concat_ranges
from feedmill.llm.words import iter_chunked_batches
from feedmill.storage.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
TOKEN_BYTES = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (the piece's token ids as
    little-endian uint32). A document that fits in one sequence is never split. Null or empty text
    yields only ``eos_id``. Every row is a document, including duplicates and rows with a null id.
    """
    # Workers cache broadcast values across tasks. Rebuilding the tokenizer in each task would
    # leak its native cache every time.
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab_broadcast.value)
        for batch in iter_chunked_batches(batches, 2 * 2**20):
            token_ids, counts = encoder.encode(batch["text"].to_pylist())
            token_ids = np.insert(token_ids, np.cumsum(counts), eos_id)
            yield _build_piece_batch(batch["doc_id"], token_ids, counts + 1, capacity)

    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned to slots deterministically by ``doc_id`` and ``start``, regardless of partitioning.
    Duplicate rows each get a slot. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    columns = pieces.drop("sequence_id", "offset").columns
    pieces = materialize(
        pieces.select("length", struct(*map(quoted, columns)).alias("piece"))
    )
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))

    # Safe to broadcast: each pattern at least halves the remaining count of some length, so the
    # slot table's size depends on the capacity rather than the number of pieces.
    joined = _number_within_length(pieces, histogram).join(broadcast(slots), "length")
    slot_index = col("number") - col("first_number")
    return joined.filter((slot_index >= 0) & (slot_index < col("slots"))).select(
        "piece.*",
        expr("first_sequence + (number - first_number) div copies").alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``offsets``, ``n_tokens`` and padded ``ids``.

    A sequence whose length is a power of two is left unpadded, for trainers that batch by length.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    size = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padding = lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "n_tokens",
            call_function(
                "rpad", token_ids, (size * TOKEN_BYTES).cast("int"), padding
            ).alias("ids"),
        )
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences using it."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter({longest: 1}) + solve_subset_sum(
            remaining, capacity - longest
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= n_sequences * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Copies of a length are added in
    groups of 1, 2, 4 and so on (binary splitting), which can form any count. Backtracking selects a
    group only if the sum is unreachable without it, saving the last-listed lengths for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        count = min(count, capacity // length)
        group_size = 1
        while count:
            copies = min(group_size, count)
            steps.append((reachable, length, copies))
            reachable |= (reachable << length * copies) & capacity_mask
            count, group_size = count - copies, 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, with its piece number range and starting position."""
    columns = [
        "length",
        "first_number",
        "slots",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    rows, assigned, sequence_id = [], Counter(), 0
    for pattern, n_sequences in plan_patterns(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            rows.append(
                (
                    length,
                    assigned[length],
                    n_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += n_sequences * copies
            offset += length * copies
        sequence_id += n_sequences
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def _number_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, a zero-based row number within each length.

    To handle skew, the ``n`` pieces of a length are numbered in about ``sqrt(n)`` salted groups.
    Both the groups and the running sum over them stay small even if most pieces have one length.
    """
    n_salts = np.ones(max(histogram, default=0) + 1, np.int64)
    n_salts[list(histogram)] = np.sqrt(list(histogram.values()))
    n_salts = from_json(lit(str(n_salts.tolist())), "array<long>")[
        col("length").cast("int")
    ]
    salted = pieces.withColumn(
        "salt", pmod(xxhash64("piece.doc_id", "piece.start"), n_salts)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    groups = salted.groupBy("length", "salt").count()
    groups = groups.select(
        "length", "salt", (running_count - col("count")).alias("before")
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    number = col("before") + row_number().over(group_window) - 1
    return salted.join(groups, ["length", "salt"]).select(
        "piece", "length", number.alias("number")
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_index = lengths_to_run_ids(piece_counts)
    start = concat_ranges(0, piece_counts) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    offsets = (lengths_to_bounds(length) * TOKEN_BYTES).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
