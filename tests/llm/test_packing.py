"""Tests for sequence packing: subset-sum optimality and round-tripping of token IDs."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmill.llm import packing
from feedmill.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, values

PIECE_SCHEMA = "doc_id long, start long, length long"


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    length_counts = {length: rng.randrange(6) for length in rng.sample(range(3, 40), 4)}
    capacity = rng.randrange(120)
    combinations = product(*(range(count + 1) for count in length_counts.values()))
    sums = (np.dot(counts, list(length_counts)) for counts in combinations)
    solution = packing.solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_patterns_fill_sequences_where_greedy_packing_would_not():
    patterns = list(
        packing.plan_patterns({5: 1, 4: 10**12, 3: 2 * 10**12 + 1, 2: 1}, 10)
    )
    assert patterns == [({5: 1, 3: 1, 2: 1}, 1), ({4: 1, 3: 2}, 10**12)]


@pytest.mark.parametrize("vocabulary", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(
    documents, monkeypatch, vocabulary
):
    monkeypatch.setattr("feedmill.llm.encoding.REMEMBERED_BYTES", 10)
    texts = [
        random_text(n, n) + "\nIt's  É\u0301 2024\u00a0<|endoftext|>!" * (n % 3)
        for n in range(40)
    ]
    path = resolve_tokenizer_path(vocabulary)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(*texts), path, 2, 50), 50
    )
    rows = values(
        packing.build_sequences(packed_df, 7, 50), "sequence_id", "n_tokens", "ids"
    )
    sequences = [np.frombuffer(ids, "<u4").tolist() for _, _, ids in rows]
    for (_, n_tokens, _), ids in zip(rows, sequences):
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 50 - n_tokens
        )

    reconstructed_ids = [[] for _ in texts]
    placements = values(packed_df, "doc_id", "start", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in placements:
        reconstructed_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert reconstructed_ids == [[*encoding.ids, 2] for encoding in encodings]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.createDataFrame(
        [(n, 0, 3 if n % 10 else 1) for n in range(3000)], PIECE_SCHEMA
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert_same_rows(packed_df, packing.pack_pieces(pieces_df.repartition(5), 10))
    assert len(set(values(packed_df, "sequence_id", "offset"))) == 3000
    assert set(values(packed_df, "sequence_id")) == set(range(900))


def test_handles_edge_case_rows(spark, odd_documents):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = packing.tokenize_and_split(odd_documents, path, 2)
    conflicting_df = with_conflicting_columns(
        pieces_df.withColumnRenamed("length", "size")
    ).drop("length")
    packed_df = packing.pack_pieces(conflicting_df.withColumnRenamed("size", "length"))
    expected_counts = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert (
        dict(values(packed_df.groupBy("doc_id").agg({"length": "sum"})))
        == expected_counts
    )
    assert values(packing.pack_pieces(pieces_df.limit(0))) == []
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_pieces(spark.createDataFrame([(1, 0, 11)], PIECE_SCHEMA), 10)
