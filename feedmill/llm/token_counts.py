"""Single-pass token counting for greedy longest-match subword tokenization.

Naive longest-match tokenization rescans characters. Here the vocabulary is a trie in which every
node stores, for a mismatch, the number of pieces greedy matching would emit and a failure link to
the node where it would resume (Song et al., "Fast WordPiece Tokenization", 2021). Each character
is read once and the pieces are never materialized.
"""

import json
from collections import deque
from collections.abc import Collection
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedmill.llm.columns import apply_text_udf, build_struct_array, with_struct_fields
from feedmill.llm.runs import sum_runs
from feedmill.llm.words import Words

# Trie roots for word-initial and continuation pieces, and a sentinel for "no node".
START, CONTINUATION, NOWHERE = 0, 1, -1

Automaton = tuple[list[dict[str, int]], list[int], list[int]]


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefix markers removed."""

    starting: Collection[str]
    continuing: Collection[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Load pieces from a SentencePiece ``.model``, a WordPiece ``.json`` or a one-per-line file."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        return Vocabulary(*_split_by_marker(pieces, "▁"))
    content = Path(path).read_text("utf-8")
    pieces, marker = content.split("\n"), "##"
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        if model.get("type") != "WordPiece":
            raise ValueError(f"{path} does not hold a WordPiece model")
        pieces = model["vocab"]
        marker = model["continuing_subword_prefix"]
    continuing, starting = _split_by_marker(pieces, marker)
    return Vocabulary(starting, continuing)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Words are split on ASCII whitespace and have no length limit. A word that greedy matching cannot
    tokenize counts as one unknown token. All counts are 0 for a null or empty text. Duplicate rows
    are preserved. Only the vocabulary's automaton is broadcast; nothing is shuffled.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )

    def count_batch(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        distinct_words, word_ids = words.distinct()
        distinct_words = (
            word.decode(errors="replace") for word in distinct_words.to_pylist()
        )
        automaton = broadcast_automaton.value
        piece_counts = np.fromiter(
            (count_word_pieces(automaton, word) for word in distinct_words), int
        )[word_ids]
        unknown_counts = sum_runs(piece_counts == 0, words.bounds)
        token_counts = sum_runs(piece_counts, words.bounds) + unknown_counts
        return build_struct_array(
            n_words=words.counts, n_tokens=token_counts, n_unknown=unknown_counts
        )

    return_type = "struct<n_words: long, n_tokens: long, n_unknown: long>"
    counts = apply_text_udf(count_batch, "text", return_type, chunk_bytes=4 * 2**20)
    return with_struct_fields(docs, counts, ["n_words", "n_tokens", "n_unknown"])


def build_automaton(vocabulary: Vocabulary) -> Automaton:
    """Build each trie node's children, failure link and number of pieces emitted on failure."""
    children: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in (
        (START, vocabulary.starting),
        (CONTINUATION, vocabulary.continuing),
    ):
        for piece in pieces:
            node = root
            for character in piece:
                if character not in children[node]:
                    children[node][character] = len(children)
                    children.append({})
                node = children[node][character]
            terminal_nodes.add(node)

    failure_links = [NOWHERE] * len(children)
    failure_pops = [0] * len(children)
    queue = deque([START, CONTINUATION])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], failure_pops[node] = CONTINUATION, 1
                continue
            link = failure_links[parent]
            pop_count = failure_pops[parent]
            while link != NOWHERE and character not in children[link]:
                link, pop_count = failure_links[link], pop_count + failure_pops[link]
            if link != NOWHERE:
                failure_links[node], failure_pops[node] = (
                    children[link][character],
                    pop_count,
                )
    return children, failure_links, failure_pops


def count_word_pieces(automaton: Automaton, word: str) -> int:
    """Count the pieces in a word's greedy tokenization, or return 0 if matching fails."""
    children, failure_links, failure_pops = automaton
    node, count = START, 0
    for character in word:
        while character not in children[node]:
            count += failure_pops[node]
            node = failure_links[node]
            if node == NOWHERE:
                return 0
        node = children[node][character]
    while node != CONTINUATION:
        count += failure_pops[node]
        node = failure_links[node]
        if node == NOWHERE:
            return 0
    return count


def _split_by_marker(
    pieces: Collection[str], marker: str
) -> tuple[list[str], list[str]]:
    marked = [
        piece.removeprefix(marker) for piece in pieces if piece.startswith(marker)
    ]
    return marked, [piece for piece in pieces if not piece.startswith(marker)]
