"""Tests for quality thresholds per language and source, and the quantile sketches they use."""

import random

import numpy as np
import pytest

from feedmill.llm import quality_rules, quantile_sketch
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, values


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    rng = random.Random(0)
    samples = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    df = spark.createDataFrame(
        [(n % 7, x) for n, x in enumerate(samples)], "part int, x double"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["part"], "x"), []
    )
    assert_same_rows(merged_df, quantile_sketch.build_sketch(df, [], "x"))
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(samples, list(quantiles.values()), method="inverted_cdf")
    (estimates,) = values(
        quantile_sketch.estimate_quantiles(merged_df, [], quantiles), *quantiles
    )
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_uses_group_thresholds_with_language_fallback(spark):
    def code_like_text(seed):
        return random_text(seed, 40).replace("a", "$")

    rows = [(None, random_text(n, 40), "en", "news", None) for n in range(300)]
    rows += [(None, code_like_text(n), "perl", "forum", None) for n in range(100)]
    groups = [("en", "news"), ("perl", "forum"), ("en", "new"), ("perl", None)]
    rows += [
        (doc_id, code_like_text(-1), *group, None)
        for doc_id, group in enumerate(groups)
    ]
    evaluated_df = quality_rules.evaluate_quality(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    rejected_df = evaluated_df.filter("NOT kept")
    assert values(rejected_df, "doc_id", "outliers") == [
        (0, ["symbols"]),
        (2, ["symbols"]),
    ]


def test_uniform_group_has_tight_thresholds_that_tolerate_noise_in_short_texts(spark):
    # Synthetic texts, deliberately corrupted with symbols, uppercase letters and repeated words.
    texts = [
        random_text(-1, 200).replace("a", "$", 16),
        random_text(-2, 200).replace("a", "A"),
        random_text(-3, 160)
        + "".join(f" {word} {word}" for word in random_text(-4, 20).split()),
        random_text(-5, 30).replace("a", "$", 1),
        random_text(-6, 5000).replace("a", "$", 16),
    ]
    rows = [(None, random_text(n, 200), "en", "news", None) for n in range(200)]
    rows += [(doc_id, text, "en", "news", None) for doc_id, text in enumerate(texts)]
    rejected_df = quality_rules.evaluate_quality(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).filter("NOT kept")
    expected = [(0, ["symbols"]), (1, ["capitals"]), (2, ["echoes"])]
    assert values(rejected_df, "doc_id", "outliers") == expected


def test_quality_counts_match_brute_force_on_edge_cases(documents):
    texts = ["a b\n\na b\n a b\n \n \na b", "1 2 3 4 5 x 1 2 3 4 5", "1 2 3 4 5"]
    texts += ["é#<字> a a a a a a"]
    metrics_df = quality_rules.add_quality_metrics(documents(*texts).coalesce(1))
    actual = values(metrics_df, "doc_id", *quality_rules.COUNT_COLUMNS[:5])
    assert [row[1:] for row in actual] == [*map(brute_force.quality_counts, texts)]


def test_handles_edge_case_rows(odd_documents):
    evaluated_df = quality_rules.evaluate_quality(odd_documents)
    assert values(evaluated_df, *quality_rules.COUNT_COLUMNS[:5]) == sorted(
        brute_force.quality_counts(row[1]) for row in EDGE_CASE_ROWS
    )
    expected = [(doc_id, "mine") for doc_id in (None, None, 5, 7, 7, 7)]
    assert values(evaluated_df.filter("kept"), "doc_id", "fences") == expected
    assert (
        values(quality_rules.drop_low_quality(odd_documents), "doc_id", "kept")
        == expected
    )
    assert values(quality_rules.evaluate_quality(odd_documents.limit(0))) == []
