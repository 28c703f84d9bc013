"""Deduplicate logged conversations by prefix and format them as training text.

A chat service logs the full history with every request, so each conversation appears once per
turn. Each turn is hashed with its position, and the running sum of the hashes identifies the prefix
ending at that turn. A conversation that matches a proper prefix of another is an earlier snapshot.

Only built-in Spark expressions are used. Matching shuffles digests instead of text, running sums
are computed per range, and prefixes are deduplicated before the anti-join. This avoids skew from
very long conversations or from an opening greeting that most conversations share.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    md5,
    struct,
    transform,
    when,
    xxhash64,
)

from feedmill.operators.joins import join_nulls_equal
from feedmill.operators.ranking import add_running_totals
from feedmill.storage.scratch import materialize

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``opening + role + after_role + text + closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other extends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers only determine order.
    Identical conversations keep the smallest ID. Duplicate rows count once, ties on turn number
    are broken by role and text digest, and null turn numbers sort last. A null role becomes
    "unknown", null text becomes empty, and all rows with a null ID form one conversation.
    """
    digests = _normalize_turns(turns).drop("text").distinct()
    sort_order = [asc_nulls_last("turn"), col("role"), col("digest")]
    numbered = add_running_totals(
        digests, sort_order, {"place": lit(1)}, within=["conv_id"]
    )
    hashed = numbered.select(
        "conv_id", "place", "place_overall", _hash_turn().alias("hash")
    )
    prefixes = add_running_totals(
        hashed, [col("place")], {"prefix": col("hash")}, ["conv_id"]
    )
    is_last = (col("place") == col("place_overall")).alias("is_last")
    prefixes = materialize(prefixes.select("conv_id", "place", "prefix", is_last))

    distinct_conversations = (
        prefixes.filter("is_last")
        .groupBy("place", "prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = (
        prefixes.filter("NOT is_last").select("place", "prefix").distinct()
    )
    maximal = distinct_conversations.join(
        proper_prefixes, ["place", "prefix"], "left_anti"
    )
    return maximal.select("conv_id", col("place").alias("n_turns"), "n_copies")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the results of ``find_maximal_conversations`` as ``text`` with ``trained_spans``.

    Each span covers the text and closing of a trained-role turn, in zero-based code point offsets.
    The output has one row per ``part`` of ``turns_per_part`` turn numbers, so a typical conversation
    fits in one row and a long one is split without truncation. Null turn numbers get a null part.
    """
    turns = _normalize_turns(turns).withColumn(
        "part", floor(col("turn") / turns_per_part)
    )
    parts = turns.select("conv_id", "part").distinct()
    maximal_parts = materialize(
        join_nulls_equal(parts, find_maximal_conversations(turns), ["conv_id"], "inner")
    )
    sorted_turns = array_sort(collect_set(struct("turn", "role", "digest", "text")))
    turns_by_part = turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.closing))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.end + length(render_header(turn))
        end = start + length(render_body(turn))
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    spans = aggregate(
        "turns", struct(lit(0).alias("end"), empty_spans.alias("spans")), add_span
    )
    text = array_join(
        transform("turns", lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return join_nulls_equal(
        turns_by_part, maximal_parts, ["conv_id", "part"], "inner"
    ).select(
        *maximal_parts.columns, text.alias("text"), spans.spans.alias("trained_spans")
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    role = coalesce("role", lit(UNKNOWN_ROLE))
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        md5(text).alias("digest"),
        text.alias("text"),
    )


def _hash_turn() -> Column:
    """Return a signed 90-bit hash as a decimal, so that billions can be summed without overflow."""
    hash_cols = ["place", "role", "digest"]
    high_bits = xxhash64(*hash_cols).cast("decimal(19, 0)")
    return (high_bits * 2**26 + F.hash(*hash_cols).bitwiseAND(2**26 - 1)).cast(
        "decimal(28, 0)"
    )
