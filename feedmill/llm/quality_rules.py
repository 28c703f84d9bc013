"""Filter documents using outlier thresholds fitted per language and source.

Typical values vary by group: German has longer words, and a code forum has more symbols. Each
signal is therefore summarised in a quantile sketch per language and source, and a document fails
if it lies far outside its group's quartiles. Tukey fences are used instead of percentile cutoffs
so that a clean source loses no documents. Groups with too few documents fall back to the merged
sketch of their language, or of the whole corpus.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedmill.llm import quantile_sketch
from feedmill.llm.columns import (
    apply_text_udf,
    row_key,
    build_struct_array,
    get_unique_column_name,
    with_struct_fields,
    drop_rows_by_key,
)
from feedmill.llm.runs import (
    combine_hashes,
    build_span_mask,
    lengths_to_run_ids,
    compute_rolling_hashes,
    sum_runs,
)
from feedmill.llm.words import Words
from feedmill.operators.joins import join_nulls_equal, salted_left_join
from feedmill.storage.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Distance from a quartile to its fence, in interquartile ranges, and the minimum number of
# documents a group needs to fit its own fences.
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 100


class Signal(NamedTuple):
    """A quality signal defined as the ratio of two count columns."""

    numerator: str
    denominator: str
    low_is_bad: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words"),
    "duplicate_lines": Signal("n_dup_lines", "n_lines"),
    "capitals": Signal("n_capitals", "word_chars"),
    "echoes": Signal("n_echoes", "n_words"),
}


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``, and the ``base_failed`` flag.

    The columns count words, their code points, symbols, non-blank lines that duplicate an earlier
    one, words in repeated five-word windows, non-blank lines, capitals A-Z and words equal to the
    previous word. A text fails the base rules if it has fewer than ten words or more than 20% of
    them are in repeated windows. Null or empty text has all counts 0 and fails.
    """
    counts = apply_text_udf(
        _compute_text_counts,
        "text",
        f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>",
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return with_struct_fields(docs, counts, COUNT_COLUMNS).withColumn(
        "base_failed", base_failed
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per group and signal from documents that pass the base rules.

    The signals' denominators are also sketched, under their column names. Sketches from separate
    crawls can be stored and unioned before calling ``fit_fences``.
    """
    values = [signal.value().alias(name) for name, signal in SIGNALS.items()]
    denominators = sorted({signal.denominator for signal in SIGNALS.values()})
    valid_docs = metrics.where(~col("base_failed")).select(
        *GROUP_COLUMNS, *values, *denominators
    )
    signals = valid_docs.unpivot(
        GROUP_COLUMNS, [*SIGNALS, *denominators], "signal", "value"
    )
    return quantile_sketch.build_sketch(signals, [*GROUP_COLUMNS, "signal"], "value")


def fit_fences(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute ``fences`` per group: a map from each signal to its ``low`` and ``high`` thresholds.

    Quartiles can be equal, so the IQR is floored at the change caused by one extra occurrence in a
    text of the group's upper-quartile size. Short texts have more sampling noise: a count varies by
    about its square root, so a text of size n may also lie up to ``chance`` / sqrt(n) beyond the
    ``lower`` and ``upper`` quartiles.
    """
    sketches = materialize(sketches)
    levels = {
        "of_source": [*GROUP_COLUMNS],
        "of_language": [GROUP_COLUMNS[0]],
        "of_corpus": [],
    }
    stats = sketches.select(*GROUP_COLUMNS, "signal").distinct()
    for level, group_columns in levels.items():
        keys = [*group_columns, "signal"]
        merged = quantile_sketch.merge(sketches, keys)
        estimates = quantile_sketch.estimate_quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        estimates = estimates.where(
            col("count") >= (min_group_size if group_columns else 0)
        )
        quartiles = estimates.select(*keys, struct("lower", "upper").alias(level))
        stats = join_nulls_equal(stats, quartiles, keys)

    def build_fence(name: str, signal: Signal) -> Column:
        lower, upper = (col("quartiles")[name][side] for side in ("lower", "upper"))
        min_iqr = 1 / col("quartiles")[signal.denominator].upper
        iqr = greatest(upper - lower, min_iqr)
        return struct(
            (lower - iqr_multiplier * iqr).alias("low"),
            (upper + iqr_multiplier * iqr).alias("high"),
            lower.alias("lower"),
            upper.alias("upper"),
            (iqr_multiplier * sqrt(upper + min_iqr)).alias("chance"),
        )

    entries = collect_list(struct("signal", coalesce(*levels)))
    groups = stats.groupBy(*GROUP_COLUMNS).agg(
        map_from_entries(entries).alias("quartiles")
    )
    fences = (
        x
        for name, signal in SIGNALS.items()
        for x in (lit(name), build_fence(name, signal))
    )
    return groups.select(*GROUP_COLUMNS, create_map(*fences).alias("fences"))


def apply_fences(metrics: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``outliers`` (the signals outside the group's fences) and the ``kept`` flag.

    A null language or source forms its own group, and a group without fences has no outliers.
    The join is salted by document to spread a skewed source across all tasks.
    """
    row_col = get_unique_column_name(metrics, "row")
    fences_col = get_unique_column_name(metrics, "fences")
    rows = metrics.select(*GROUP_COLUMNS, struct("*").alias(row_col))
    joined = salted_left_join(
        rows, fences, GROUP_COLUMNS, spread_by=col(row_col)["doc_id"]
    )
    joined = joined.select(f"{row_col}.*", col("fences").alias(fences_col))

    def label_outlier(name: str, signal: Signal) -> Column:
        value = signal.value()
        fence = col(fences_col)[name]
        noise_margin = try_divide(fence.chance, sqrt(signal.denominator))
        low = least(fence.low, fence.lower - noise_margin)
        high = greatest(fence.high, fence.upper + noise_margin)
        return when((value > high) | ((value < low) & signal.low_is_bad), name)

    outliers = array_compact(
        array(*(label_outlier(*entry) for entry in SIGNALS.items()))
    )
    is_valid = ~col("base_failed") & (size("outliers") == 0)
    return (
        joined.withColumn("outliers", outliers)
        .withColumn("kept", is_valid)
        .drop(fences_col)
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Add the counts, ``base_failed``, ``outliers`` and ``kept`` to every row, and drop ``text``.

    Text is read once and never shuffled. Duplicate rows are each counted and get the same result.
    """
    metrics = materialize(add_quality_metrics(docs).drop("text"))
    fences = materialize(
        fit_fences(build_signal_sketches(metrics), iqr_multiplier, min_group_size)
    )
    return apply_fences(metrics, fences)


def drop_low_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    keyed = docs.select("doc_id", "text", *GROUP_COLUMNS, row_key().alias("doc"))
    rejected = (
        evaluate_quality(keyed, iqr_multiplier, min_group_size)
        .where("NOT kept")
        .select("doc")
    )
    return drop_rows_by_key(docs, materialize(rejected.distinct()))


def _compute_text_counts(texts: list[bytes]) -> pa.Array:
    words = Words(texts)
    hashes = combine_hashes(
        words.hashes(), lengths_to_run_ids(words.counts).view(np.uint64)
    )
    starts = words.window_starts(REPEAT_WINDOW)
    starts = starts[
        pd.Index(compute_rolling_hashes(hashes, REPEAT_WINDOW)[starts]).duplicated(
            keep=False
        )
    ]
    equals_previous = np.zeros(len(words), bool)
    equals_previous[1:] = hashes[1:] == hashes[:-1]
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return np.fromiter(
            (len(text) - len(text.translate(None, byte_set)) for text in texts), int
        )

    whitespace_and_continuation_bytes = string.whitespace.encode() + bytes(
        range(0x80, 0xC0)
    )
    return build_struct_array(
        n_words=words.counts,
        word_chars=np.fromiter(map(len, texts), int)
        - count_bytes(whitespace_and_continuation_bytes),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=np.fromiter(
            (len(doc_lines) - len(set(doc_lines)) for doc_lines in lines), int
        ),
        n_repeat_words=sum_runs(
            build_span_mask(len(words), starts, starts + REPEAT_WINDOW), words.bounds
        ),
        n_lines=np.fromiter(map(len, lines), int),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_echoes=sum_runs(equals_previous, words.bounds),
    )
