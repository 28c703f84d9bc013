"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

Each passage is a set of word shingles. A document window of the same size matches if it contains
the required fraction of them. With a passage's shingles sorted by ascending corpus frequency, any
matching window must contain one of the first few: the prefix. Only prefix shingles are used as
join keys, which keeps common phrases out of the shuffle. Length and positional filters prune the
candidates, and the rest are verified by exact containment (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008).

The corpus is scanned twice, to count and to probe, and is never shuffled. Tasks select shingles
with fixed-size Bloom filters, so the benchmark can be any size: a higher false positive rate only
sends more rows to the joins.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    md5,
    rank,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from feedmill.llm.columns import (
    row_key,
    build_struct_array,
    encode_utf8,
    drop_rows_by_key,
)
from feedmill.llm.runs import (
    lengths_to_bounds,
    lengths_to_run_ids,
    concat_ranges,
    compute_rolling_hashes,
)
from feedmill.llm.words import ALPHANUMERIC, Words, iter_chunked_batches
from feedmill.operators.joins import look_up, salted_left_join
from feedmill.storage.scratch import materialize

# Each Bloom filter has 2^20 64-bit blocks (8 MB).
_BLOOM_INDEX_BITS = 20

# Maximum number of probe rows a task builds at once.
_PROBE_BATCH_SIZE = 20_000

_PROBE_TYPE = pa.struct(
    {
        "shingle": pa.int64(),
        "origin": pa.int32(),
        "lead": pa.int32(),
        "context": pa.list_(pa.binary()),
        "nearby": pa.list_(pa.int64()),
    }
)


class MatchConfig(NamedTuple):
    """Passage matching criteria and the document contamination threshold.

    ``passage_words``: sliding window size in words; a shorter item forms a single passage.
    ``containment``: fraction of a passage's distinct shingles that a window must contain.
    ``verbatim``: whether the window must also match the passage's exact word sequence.
    ``hit_percent``: minimum percentage of matched words for a document to be contaminated.
    """

    passage_words: int = 13
    shingle_words: int = 5
    containment: float = 1.0
    verbatim: bool = True
    hit_percent: int = 5


def detect_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    ``items`` must have ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. The ``spans`` output column lists matching windows by start
    word and size. Null or empty text on either side has no words and never matches. Duplicate
    items count once, and an item with a null id counts towards ``n_hit`` but is omitted from
    ``item_ids``. Duplicate documents are preserved.
    """
    return _build_contamination_report(docs, items, config).drop("doc")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated_keys = (
        _build_contamination_report(docs, items, config)
        .where("contaminated")
        .select("doc")
    )
    return drop_rows_by_key(docs, materialize(contaminated_keys.distinct()))


def _build_contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    if not (
        0 < config.containment <= 1
        and config.passage_words >= config.shingle_words >= 1
    ):
        raise ValueError(f"not a possible rule: {config}")
    texts = docs.select(
        "doc_id", row_key().alias("doc"), encode_utf8("text").alias("text")
    )
    item_passages = materialize(_extract_item_passages(items, config))
    passages = item_passages.drop("item_id").distinct()
    widths = [width for (width,) in item_passages.select("width").distinct().collect()]
    benchmark_bloom = _build_bloom_filter(
        item_passages.select(explode("shingles").alias("shingle"))
    )

    prefixes = materialize(
        _select_prefix_shingles(
            passages, _count_shingle_frequencies(texts, benchmark_bloom, widths), config
        )
    )
    scanned = materialize(
        _scan(texts, _build_bloom_filter(prefixes), benchmark_bloom, widths, config)
    )
    probes = scanned.where("probe IS NOT NULL").select("doc", "probe.*")
    matches = _verify_candidates(probes, prefixes, config).groupBy("doc", "passage")
    matches = materialize(matches.agg(collect_set("span").alias("spans")))

    spans = array_sort(array_distinct(flatten(collect_list("spans")))).alias("spans")
    passage_item_ids = item_passages.select("passage", "item_id").distinct()
    item_matches = salted_left_join(
        matches, passage_item_ids, ["passage"], spread_by="doc"
    )
    item_ids = array_sort(collect_set("item_id")).alias("ids")
    report = (
        scanned.where("probe IS NULL")
        .join(matches.groupBy("doc").agg(spans), "doc", "left")
        .join(item_matches.groupBy("doc").agg(item_ids), "doc", "left")
    )
    spans = coalesce("spans", array())
    hit_positions = transform(
        spans, lambda span: sequence(span.start, span.start + span.size - 1)
    )
    n_hit = size(array_distinct(flatten(hit_positions))).cast("long")
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= config.hit_percent * col("n_words")
    )
    return report.select(
        "doc",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("ids", array()).alias("item_ids"),
        spans.alias("spans"),
    ).withColumn("contaminated", is_contaminated)


def _extract_item_passages(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into passages, each with its ``words`` and its ``shingles`` of ``width`` words."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            words = Words(batch["text"].to_pylist(), ALPHANUMERIC)
            sizes = np.minimum(words.counts, config.passage_words)
            widths = np.minimum(sizes, config.shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                counts = np.where(widths == width, words.counts - sizes + 1, 0)
                item_indices = lengths_to_run_ids(counts)
                starts = concat_ranges(words.bounds[:-1], counts)
                shingles = compute_rolling_hashes(words.hashes(), width).view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "width": np.full(len(item_indices), width, np.int32),
                        "words": _build_list_array(
                            words.spellings(), starts, sizes[item_indices]
                        ),
                        "shingles": _build_list_array(
                            pa.array(shingles), starts, sizes[item_indices] - width + 1
                        ),
                    }
                )

    id_type = items.schema["item_id"].dataType.simpleString()
    passages = items.select("item_id", encode_utf8("text").alias("text")).mapInArrow(
        extract_passages,
        f"item_id {id_type}, width int, words array<binary>, shingles array<long>",
    )
    passage_text = array_join(col("words").cast("array<string>"), " ")
    return passages.withColumn("passage", unhex(md5(passage_text)))


def _count_shingle_frequencies(
    texts: DataFrame, benchmark_bloom: Broadcast, widths: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark ``shingle`` across the corpus."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            words = Words(batch["text"].to_pylist(), ALPHANUMERIC)
            hashes = words.hashes()
            for width in widths:
                shingles = compute_rolling_hashes(hashes, width)[
                    words.window_starts(width)
                ]
                shingles = shingles[
                    _bloom_might_contain(benchmark_bloom.value, shingles)
                ]
                distinct_shingles, occurrences = np.unique(shingles, return_counts=True)
                yield pa.record_batch(
                    {"shingle": distinct_shingles.view(np.int64), "times": occurrences}
                )

    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, times long")
    return counts.groupBy("shingle").agg(F.sum("times").alias("frequency"))


def _select_prefix_shingles(
    passages: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each passage's rarest shingles (its prefix) with their ``offset``.

    The prefix length is one more than the number of shingles a matching window may be missing.
    Prefix shingles absent from the corpus are dropped, which often eliminates the whole passage.
    """
    passage_shingles = passages.select(
        "passage", explode(array_distinct("shingles")).alias("shingle")
    )
    frequency_window = Window.partitionBy("passage").orderBy(
        asc_nulls_first("frequency"), "shingle"
    )
    ranked = look_up(passage_shingles, frequencies, ["shingle"]).withColumn(
        "rank", rank().over(frequency_window)
    )
    n_distinct = size(array_distinct("shingles"))
    min_overlap = ceil(lit(config.containment).cast("decimal(10, 9)") * n_distinct)
    offset = (array_position("shingles", col("shingle")) - 1).cast("int")
    return (
        ranked.join(passages, "passage")
        .where((col("rank") <= n_distinct - min_overlap + 1) & isnotnull("frequency"))
        .withColumns({"needed": min_overlap, "offset": offset})
    )


def _scan(
    texts: DataFrame,
    prefix_bloom: Broadcast,
    benchmark_bloom: Broadcast,
    widths: list[int],
    config: MatchConfig,
) -> DataFrame:
    """Emit one row per document, plus one ``probe`` row per prefix shingle occurrence.

    A probe covers every window that could contain the shingle. ``context`` holds the words starting
    at word offset ``origin``, of which ``lead`` precede the shingle. ``nearby`` holds the context's
    shingles, with nulls for those rejected by the benchmark Bloom filter.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            words = Words(batch["text"].to_pylist(), ALPHANUMERIC)
            hashes = words.hashes()
            docs = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield docs.append_column("probe", pa.nulls(len(docs), _PROBE_TYPE))
            for width in widths:
                shingles = compute_rolling_hashes(hashes, width)
                starts = words.window_starts(width)
                starts = starts[
                    _bloom_might_contain(prefix_bloom.value, shingles[starts])
                ]
                context_radius = (
                    config.passage_words - width if width == config.shingle_words else 0
                )
                for offset in range(0, len(starts), _PROBE_BATCH_SIZE):
                    positions = starts[offset : offset + _PROBE_BATCH_SIZE]
                    probes = _build_probes(
                        words,
                        shingles,
                        benchmark_bloom.value,
                        positions,
                        width,
                        context_radius,
                    )
                    yield docs.take(words.text_of(positions)).append_column(
                        "probe", probes
                    )

    fields = [*texts.drop("text").schema, StructField("n_words", LongType())]
    return texts.mapInArrow(
        scan_partition, StructType(fields).add("probe", from_arrow_type(_PROBE_TYPE))
    )


def _build_probes(
    words: Words,
    shingles: np.ndarray,
    benchmark_bloom: np.ndarray,
    positions: np.ndarray,
    width: int,
    context_radius: int,
) -> pa.Array:
    doc_indices = words.text_of(positions)
    starts = np.maximum(positions - context_radius, words.bounds[doc_indices])
    sizes = (
        np.minimum(positions + context_radius, words.bounds[doc_indices + 1] - width)
        - starts
        + 1
    )
    context_shingles = shingles[concat_ranges(starts, sizes)]
    context_shingles = pa.array(
        context_shingles.view(np.int64),
        mask=~_bloom_might_contain(benchmark_bloom, context_shingles),
    )
    return build_struct_array(
        shingle=shingles[positions].view(np.int64),
        origin=starts - words.bounds[doc_indices],
        lead=positions - starts,
        context=_build_list_array(words.spellings(), starts, sizes + width - 1),
        nearby=pa.ListArray.from_arrays(lengths_to_bounds(sizes), context_shingles),
    ).cast(_PROBE_TYPE)


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``doc``, ``passage`` and ``span`` for each passage-sized window that matches.

    The length filter requires enough benchmark shingles around the probe. The positional filters
    require the window to cover the probe and enough of those shingles. In verbatim mode, the probe
    must also be at the same offset in the window as in the passage.
    """
    length_filter = "size(array_compact(nearby)) >= needed"
    window_shifts = (
        "sequence(greatest(lead + width - size, 0), least(lead, size(context) - size))"
    )
    alignment_filter = "shift + offset = lead" if config.verbatim else "true"
    verbatim_filter = (
        "slice(context, shift + 1, size) = words" if config.verbatim else "true"
    )
    span = struct((col("origin") + col("shift")).alias("start"), "size")
    return (
        salted_left_join(probes, prefixes, ["shingle"], spread_by="doc")
        .where(length_filter)
        .withColumn("size", least(size("words"), size("context")))
        .withColumn("shift", explode(expr(window_shifts)))
        .withColumn(
            "window", expr("array_compact(slice(nearby, shift + 1, size - width + 1))")
        )
        .where(f"{alignment_filter} AND size(window) >= needed")
        .where(
            f"size(array_intersect(window, shingles)) >= needed AND {verbatim_filter}"
        )
        .select("doc", "passage", span.alias("span"))
    )


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter of ``shingle``; each value sets two bits in one block."""
    block_index = shiftrightunsigned("shingle", 64 - _BLOOM_INDEX_BITS).alias("cell")
    bits = expr(
        "bit_or(shiftleft(1L, shingle & 63) | shiftleft(1L, shingle >> 6 & 63))"
    )
    nonzero_blocks = df.groupBy(block_index).agg(bits.alias("bits")).toArrow()
    bloom = np.zeros(2**_BLOOM_INDEX_BITS, np.int64)
    bloom[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _bloom_might_contain(bloom: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    blocks = bloom[(shingles >> 64 - _BLOOM_INDEX_BITS).view(np.int64)]
    return (blocks >> (shingles & 63) & blocks >> (shingles >> 6 & 63) & 1).astype(bool)


def _build_list_array(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_bounds(lengths), values.take(concat_ranges(starts, lengths))
    )
