"""Tests for SimHash grouping and the Gray-order index, checked against all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from feedmill.llm import gray_index, simhash
from feedmill.operators.components import find_component_roots
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, random_text
from tests.support import values


def near_duplicate_fingerprints(count: int, distance: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1, 30])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_index_finds_exactly_the_fingerprints_within_radius(monkeypatch):
    monkeypatch.setattr(gray_index, "FRONTIER", 500)
    fingerprints = near_duplicate_fingerprints(600, 4)
    sizes = np.array([1, 70, len(fingerprints) - 71])
    pages = np.arange(len(fingerprints)) % 3
    batches = gray_index.GrayIndex(fingerprints, sizes).search(
        fingerprints, pages, np.full(len(fingerprints), -1), 4
    )
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    expected = np.argwhere(
        within_radius & (pages[:, None] == np.repeat(range(3), sizes))
    )
    assert sorted(np.hstack(list(batches)).T.tolist()) == expected.tolist()


@pytest.mark.parametrize(("radius", "page_size"), [(4, 2048), (4, 7), (9, 5)])
def test_connected_components_match_brute_force(spark, radius, page_size):
    fingerprints = np.sort(near_duplicate_fingerprints(700, radius).view(np.int64))
    fingerprints_df = spark.createDataFrame(fingerprints.tolist(), "long").toDF(
        "fingerprint"
    )
    roots = dict(
        values(
            find_component_roots(
                simhash.link_fingerprints(fingerprints_df, radius, page_size)
            )
        )
    )
    root_indices = brute_force.connected_components(
        fingerprints.view(np.uint64), radius
    )
    assert [roots.get(fp, fp) for fp in fingerprints.tolist()] == fingerprints[
        root_indices
    ].tolist()


def test_skewed_shard_search_is_exact_and_split_across_tasks(spark):
    fingerprints = near_duplicate_fingerprints(700, 4)
    rows = [
        (9, node, fp, ~fp)
        for node, fp in enumerate(fingerprints.view(np.int64).tolist())
    ]
    page_summaries_df = spark.createDataFrame(
        rows, "shard long, node long, ones long, zeros long"
    )
    pairs_df = simhash._find_candidate_page_pairs(page_summaries_df, 4).withColumn(
        "task", spark_partition_id()
    )
    actual = np.array(values(pairs_df, "one", "other", "task"))
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    assert actual[:, :2].tolist() == np.argwhere(np.triu(within_radius, 1)).tolist()
    assert np.bincount(actual[:, 2]).max() < len(actual) / 2


@pytest.mark.parametrize(
    ("count", "shardings"), [(10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_shard(count, shardings):
    masks = simhash._build_shard_masks(count, 4, simhash.PAGE_SIZE)
    rng = random.Random(0)
    assert len(masks) == shardings
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_keeps_smallest_doc_id_per_group(documents):
    base_text = LONG_TEXT[:30_000]
    texts = [
        random_text(9, 50),
        f"{base_text} more",
        base_text.upper(),
        *["copy"] * 500,
    ]
    assert values(simhash.drop_near_duplicates(documents(*texts)), "doc_id") == [
        0,
        1,
        3,
    ]


def test_handles_edge_case_rows(odd_documents):
    groups = values(simhash.find_near_duplicate_groups(odd_documents))
    assert [component for _, _, component in groups] == [
        None,
        None,
        1,
        1,
        1,
        4,
        5,
        6,
        7,
        7,
        7,
    ]
    expected = sorted(brute_force.simhash_fingerprint(row[1]) for row in EDGE_CASE_ROWS)
    assert sorted(fp % 2**64 for _, fp, _ in groups) == expected
    deduped_df = simhash.drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert values(deduped_df, "doc_id") == [None, None, 1, 4, 5, 6, 7, 7]
    assert values(simhash.find_near_duplicate_groups(odd_documents.limit(0))) == []
