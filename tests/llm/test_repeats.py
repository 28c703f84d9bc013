"""Tests for substring deduplication, checked against brute-force n-gram counting."""

import random

import pytest

from feedmill.llm import repeats
from feedmill.session import session_settings
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, random_text
from tests.support import values


@pytest.fixture
def tiny_portions(spark, monkeypatch):
    """Lower the size limits so short texts span as many chunks and batches as a large corpus."""
    monkeypatch.setattr(repeats, "REDUCED_BYTES", 200)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize("min_words", [1, 2, 6, 7])
def test_removes_exactly_the_duplicate_ngrams(documents, tiny_portions, min_words):
    rng = random.Random(min_words)
    vocabulary = (
        ["a", "b", "A", "é"]
        if min_words > 2
        else [*map(str, range(900 // min_words**4))]
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(80)]
    actual = values(
        repeats.remove_repeats(documents(*texts), min_words), "doc_id", "text"
    )
    expected = brute_force.remove_duplicate_ngrams(texts, min_words)
    assert [brute_force.words(text) for _, text in actual] == expected
    assert 0 < sum(map(len, expected)) < sum(len(text.split()) for text in texts)


def test_handles_more_shards_than_tasks(documents, tiny_portions, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_TASKS", 3)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(80)]
    actual = values(
        repeats.remove_repeats(documents(*texts), 6, shard_bytes=5), "doc_id", "text"
    )
    assert [
        brute_force.words(text) for _, text in actual
    ] == brute_force.remove_duplicate_ngrams(texts, 6)


def test_finds_full_repeated_spans_at_any_offset_and_ignores_short_spans(documents):
    texts, expected = [], []
    for offset in range(20):
        for length in (34, 35, 60):
            passage = random_text(1000 * offset + length, length)
            for start in (offset, 3):
                expected += [(len(texts), start, start + length)] * (length >= 35)
                unique_words = [f"{len(texts)}/{i}" for i in range(30)]
                texts.append(
                    " ".join([*unique_words[:start], passage, *unique_words[start:]])
                )
    assert (
        values(repeats.find_repeated_spans(documents(*texts).repartition(7)))
        == expected
    )


def test_preserves_whitespace_in_remaining_text(documents):
    suffix = LONG_TEXT[-6 * 40 :].strip()
    texts = [
        f" One\n\ntwo {suffix.replace(' ', '  ')}\nthree\t4 ",
        LONG_TEXT,
        "ha " * 36,
        "ho " * 35,
    ]
    actual = values(
        repeats.remove_repeats(documents(*texts)), "doc_id", "n_removed", "text"
    )
    expected_texts = [
        " One\n\ntwo three\t4 ",
        LONG_TEXT.removesuffix(suffix),
        "",
        texts[3],
    ]
    assert actual == list(zip(range(4), [40, 40, 36, 0], expected_texts))


def test_handles_edge_case_rows(odd_documents):
    deduped_df = repeats.remove_repeats(odd_documents)
    assert (
        values(deduped_df.filter("n_removed > 0"), "doc_id", "text", "spans")
        == [(7, "", "mine")] * 2
    )
    unchanged_rows = values(deduped_df.filter("n_removed = 0"), "doc_id", "text")
    assert set(unchanged_rows) == {
        row[:2] for row in EDGE_CASE_ROWS if EDGE_CASE_ROWS.count(row) == 1
    }
    assert values(repeats.remove_repeats(odd_documents.limit(0))) == []
