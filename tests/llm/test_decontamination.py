"""Tests comparing the prefix-filtered join with a brute-force scan of every document window."""

import math
import random

import pytest

from feedmill.llm import decontamination
from feedmill.llm.decontamination import MatchConfig
from tests.llm import brute_force
from tests.llm.brute_force import ngrams
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture
def benchmark_items(spark):
    return lambda items: spark.createDataFrame(items, "item_id long, text string")


def random_texts(seed: int, count: int, lengths: range) -> list[str]:
    rng = random.Random(seed)
    words = ["a", "B,", "c-d", "é", "É", "1_"]
    return [" ".join(rng.choices(words, k=rng.choice(lengths))) for _ in range(count)]


def test_verbatim_matching_agrees_with_brute_force(documents, benchmark_items):
    texts = random_texts(0, 80, range(60))
    items = [*enumerate(random_texts(1, 30, range(2, 12)))]
    result_df = decontamination.detect_contamination(
        documents(*texts), benchmark_items(items), MatchConfig(6, 3)
    )
    assert [
        row[1:] for row in values(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    ] == (brute_force.find_ngram_overlaps(texts, items, 6))


@pytest.mark.parametrize("share", [0.5, 0.75, 1.0])
def test_finds_all_windows_meeting_overlap_threshold(documents, benchmark_items, share):
    texts, items = random_texts(2, 40, range(40)), random_texts(3, 6, range(5, 12))
    texts += [f"{text} {item} {text}" for text, item in zip(texts, items)]
    expected = set()
    for doc_id, words in enumerate(map(brute_force.plain_words, texts)):
        for item in map(brute_force.plain_words, items):
            for passage in ngrams(item, min(9, len(item))):
                shingles = set(ngrams(passage, 2))
                size = min(len(passage), len(words))
                for start, window in enumerate(ngrams(words, size)):
                    if len(shingles & set(ngrams(window, 2))) >= math.ceil(
                        share * len(shingles)
                    ):
                        expected.add((doc_id, start, size))
    config = MatchConfig(9, 2, share, verbatim=False)
    items = benchmark_items(enumerate(items))
    result_df = decontamination.detect_contamination(documents(*texts), items, config)
    assert (
        values(result_df.selectExpr("doc_id", "inline(spans)"))
        == sorted(expected)
        != []
    )


def test_drops_documents_at_five_percent_overlap(documents, benchmark_items):
    item = random_text(0, 13)
    texts = [
        f"{random_text(1, 247)} {item.upper()}!",
        f"{random_text(1, 248)} {item}",
        item[6:],
    ]
    clean_df = decontamination.drop_contaminated(
        documents(*texts), benchmark_items([(1, item)])
    )
    assert values(clean_df, "doc_id") == [1, 2]


def test_handles_edge_case_rows(odd_documents, benchmark_items):
    rows = [
        (1, None),
        (2, "?!"),
        *[(3, LONG_TEXT[-120:])] * 2,
        (None, random_text(2, 20)),
        (4, "字"),
    ]
    items_df = with_conflicting_columns(benchmark_items(rows))
    result_df = decontamination.detect_contamination(odd_documents, items_df)
    expected = brute_force.find_ngram_overlaps([row[1] for row in EDGE_CASE_ROWS], rows)
    assert values(result_df, "n_words", "n_hit", "item_ids") == sorted(expected)
    clean_df = decontamination.drop_contaminated(odd_documents, items_df)
    assert clean_df.columns == odd_documents.columns
    assert values(clean_df, "doc_id") == [None, None, 1, 2, 3, 4, 5, 7]
    assert decontamination.drop_contaminated(
        odd_documents, items_df.limit(0)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        values(decontamination.detect_contamination(odd_documents.limit(0), items_df))
        == []
    )
