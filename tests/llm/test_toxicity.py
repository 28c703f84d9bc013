"""Tests for the toxicity classifier. The "insults" are nonsense words made up for the tests."""

import random

import numpy as np
import pytest

from feedmill.llm import recurrent, toxicity, toxicity_model
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)
from tests.support import values

INSULTS = ["zorkwit", "zorkwits", "zorkwitted", "blargface"]


def text_with_insults(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 20 + seed % 150).split()
    for _ in range(1 + len(words) // 60):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark, documents):
    texts = [
        random_text(n, 20 + n % 150) if n % 5 else text_with_insults(n)
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return with_conflicting_columns(documents(*texts)), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in recurrent.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logits, cache = recurrent.forward(weights, inputs, mask, learning=True)
    gradients, d_inputs = recurrent.backward(weights, cache, np.ones(2))
    for tensor, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        direction = rng.normal(size=tensor.shape)
        tensor += 1e-7 * direction
        numerical_derivative = (
            recurrent.forward(weights, inputs, mask)[0] - logits
        ).sum() / 1e-7
        tensor -= 1e-7 * direction
        assert numerical_derivative == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )


def test_detects_single_insult_at_any_position_and_in_unseen_forms(model):
    words = random_text(-1, 200).split()
    texts = [
        " ".join([*words[:position], "zorkwit", *words[position:]])
        for position in range(201)
    ]
    texts += [f"{LONG_TEXT} BLARGFACE!", f"{random_text(-2, 9)} zorkwitlike"]
    assert (
        toxicity_model.score(model, [*map(str.encode, texts)]).min()
        >= toxicity.THRESHOLD
    )


def test_training_is_independent_of_partitioning(training, model):
    retrained = toxicity.train(*(df.repartition(3) for df in training))
    assert all(
        np.array_equal(model.weights[name], retrained.weights[name])
        for name in model.weights
    )


def test_training_sample_respects_size_limits(training, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: (texts, labels))
    assert np.bincount(toxicity.train(*training, texts_per_label=10)[1]).max() == 10
    assert 0 < sum(map(len, toxicity.train(*training, bytes_per_label=3000)[0])) <= 6000


def test_handles_edge_case_rows(odd_documents, documents, training, model):
    scored_df = toxicity.score_documents(odd_documents, model)
    assert values(scored_df, "predicted") == [0] * len(EDGE_CASE_ROWS)
    assert values(scored_df.filter("doc_id <= 3"), "score") == [0, 0, 0]
    assert values(toxicity.drop_toxic(odd_documents, model), "score") == ["mine"] * len(
        EDGE_CASE_ROWS
    )
    assert values(toxicity.score_documents(odd_documents.limit(0), model)) == []
    untrained_model = toxicity.train(odd_documents.limit(0), training[1])
    assert values(
        toxicity.score_documents(documents("zorkwit"), untrained_model), "score"
    ) == [0]
