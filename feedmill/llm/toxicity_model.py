"""A recurrent toxicity classifier over word and character n-gram embeddings.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so an
inflected or misspelled insult is still recognised. The network scores overlapping windows, and a
text's score is the maximum over its windows. Labels are per text, so training also uses the
highest-scoring window (multiple-instance learning).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from feedmill.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from feedmill.llm.runs import (
    lengths_to_bounds,
    lengths_to_run_ids,
    concat_ranges,
    compute_rolling_hashes,
)
from feedmill.llm.words import ALPHANUMERIC, Words

WINDOW, STRIDE = 48, 40
NGRAM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
EMBEDDING, HIDDEN = 8, 12

# Vocabulary limits: the most frequent words (for context) and the most discriminative features.
NUM_COMMON_WORDS = 100
MAX_DISCRIMINATIVE_FEATURES = 2000

PASSES = 3
STEPS_PER_PASS = 70
CLEAN_PER_STEP = 48
TOXIC_PER_STEP = 16
LEARNING_RATE = 0.01

# L2 regularization strength toward the initial values, for embeddings and for other weights.
EMBEDDING_PULL, NETWORK_PULL = 0.1, 0.003

# Label noise rate: the probability that a text is labelled toxic regardless of its words.
# Modelling it keeps the network from overfitting to such texts.
UNEXPLAINED = 0.03

WINDOW_BATCH_SIZE = 256

# Maps each feature kind to the (word ids, embedding rows) of its in-vocabulary occurrences.
Features = dict[str, tuple[np.ndarray, np.ndarray]]


class Model(NamedTuple):
    """The vocabulary of ``word`` and ``gram`` feature hashes, and the model weights."""

    vocabulary: dict[str, np.ndarray]
    weights: Weights


class WindowedTexts:
    """Texts as sliding windows of dictionary-encoded words. Windows are indexed in text order."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, ALPHANUMERIC)
        distinct_words, self.tokens = words.distinct()
        self.spellings = distinct_words.to_pylist()
        self.word_bounds = words.bounds
        last_start = np.maximum(words.counts - WINDOW, 0)
        self.windows_per_text = np.where(
            words.counts > 0, -(-last_start // STRIDE) + 1, 0
        )
        self.text = lengths_to_run_ids(self.windows_per_text)
        offsets = np.minimum(
            STRIDE * concat_ranges(0, self.windows_per_text), last_start[self.text]
        )
        self._starts = words.bounds[self.text] + offsets
        self._sizes = np.minimum(words.counts, WINDOW)[self.text]

    def batch(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id at each time step of each window, and a mask of non-padding steps."""
        steps = np.arange(WINDOW)[:, None]
        mask = steps < self._sizes[windows]
        return self.tokens[self._starts[windows] + steps * mask], mask.astype(
            np.float32
        )


def score(model: Model, texts: Sequence[bytes]) -> np.ndarray:
    """Return the maximum probability over each text's windows, or 0 for a text without words."""
    windowed = WindowedTexts(texts)
    features = _lookup_features(model.vocabulary, windowed.spellings)
    scores = np.zeros(len(texts))
    logits = _compute_window_logits(model.weights, features, windowed).astype(
        np.float64
    )
    np.maximum.at(scores, windowed.text, sigmoid(logits))
    return scores


def fit(texts: Sequence[bytes], labels: np.ndarray, seed: int = 0) -> Model:
    """Train on labelled texts. If either class has no texts, the model scores everything 0.

    Each epoch selects the highest-scoring window of every text and oversamples the clean windows
    with high scores (hard negative mining).
    """
    rng = np.random.default_rng(seed)
    windowed = WindowedTexts(texts)
    model = _init_model(windowed, labels, rng)
    features = _lookup_features(model.vocabulary, windowed.spellings)
    has_words = windowed.windows_per_text > 0
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights["output_bias"][:] = -np.inf
        return model

    optimiser = Adam(model.weights)
    window_bounds = lengths_to_bounds(windowed.windows_per_text)
    initial_weights = {name: values.copy() for name, values in model.weights.items()}
    targets = np.repeat([False, True], [CLEAN_PER_STEP, TOXIC_PER_STEP])
    for epoch in range(PASSES):
        logits = _compute_window_logits(model.weights, features, windowed)
        ranked_windows = np.lexsort([-logits, windowed.text])
        clean_windows, toxic_windows = (
            ranked_windows[window_bounds[indices]] for indices in class_indices
        )
        sampling_weights = 0.1 + sigmoid(logits[clean_windows].astype(np.float64))
        for _ in range(STEPS_PER_PASS):
            hard_negatives = rng.choice(
                clean_windows,
                CLEAN_PER_STEP,
                p=sampling_weights / sampling_weights.sum(),
            )
            windows = np.concatenate(
                [hard_negatives, rng.choice(toxic_windows, TOXIC_PER_STEP)]
            )
            gradients = _compute_gradients(
                model.weights, features, *windowed.batch(windows), targets
            )
            for name, values in model.weights.items():
                l2_strength = EMBEDDING_PULL if name in features else NETWORK_PULL
                gradients[name] += l2_strength * (values - initial_weights[name])
            optimiser.step(gradients, LEARNING_RATE * (1 - epoch / PASSES))
    return model


def _extract_features(
    distinct_words: list[bytes],
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield feature batches as (kind, word ids, 64-bit feature values).

    An n-gram's value is its raw bytes, sliced from the space-padded word and read as an integer.
    """
    joined = b" ".join([b"", *distinct_words, b""])
    words = Words([joined])
    uint64_view = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=1)
    yield "word", np.arange(len(words)), words.hashes()
    for size in NGRAM_BYTE_LENGTHS:
        counts = np.maximum(words.ends - words.starts + 3 - size, 0)
        yield "gram", lengths_to_run_ids(counts), uint64_view[
            concat_ranges(words.starts - 1, counts)
        ] & 256**size - 1


def _lookup_features(
    vocabulary: dict[str, np.ndarray], distinct_words: list[bytes]
) -> Features:
    matches = {kind: [] for kind in vocabulary}
    for kind, word_ids, values in _extract_features(distinct_words):
        rows = pd.Index(vocabulary[kind]).get_indexer(values)
        in_vocabulary = np.flatnonzero(rows >= 0)
        matches[kind].append((word_ids[in_vocabulary], rows[in_vocabulary]))
    return {kind: tuple(np.hstack(batches)) for kind, batches in matches.items()}


def _embed_words(weights: Weights, features: Features, num_words: int) -> np.ndarray:
    column_sums = [
        np.bincount(word_ids, column[rows], num_words)
        for kind, (word_ids, rows) in features.items()
        for column in weights[kind].T
    ]
    return np.tanh(np.stack(column_sums, axis=1, dtype=np.float32))


def _compute_window_logits(
    weights: Weights, features: Features, windowed: WindowedTexts
) -> np.ndarray:
    inputs = _embed_words(weights, features, len(windowed.spellings))
    logits = np.empty(len(windowed.text), np.float32)
    for start in range(0, len(logits), WINDOW_BATCH_SIZE):
        windows = slice(start, start + WINDOW_BATCH_SIZE)
        tokens, mask = windowed.batch(windows)
        logits[windows] = forward(weights, inputs.take(tokens, axis=0).mT, mask)[0]
    return logits


def _compute_gradients(
    weights: Weights,
    features: Features,
    tokens: np.ndarray,
    mask: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """Backpropagate a batch's mean cross-entropy loss to all weights, including the embeddings."""
    batch_word_ids, tokens = np.unique(tokens, return_inverse=True)
    batch_features = {}
    for kind, (word_ids, rows) in features.items():
        in_batch = np.isin(word_ids, batch_word_ids)
        batch_features[kind] = (
            np.searchsorted(batch_word_ids, word_ids[in_batch]),
            rows[in_batch],
        )
    inputs = _embed_words(weights, batch_features, len(batch_word_ids))
    logits, cache = forward(weights, inputs[tokens].mT, mask, learning=True)
    probs = sigmoid(logits)
    scaled_probs = (1 - UNEXPLAINED) * probs
    d_logits = np.where(
        targets, (probs - 1) * scaled_probs / (scaled_probs + UNEXPLAINED), probs
    )
    gradients, d_steps = backward(weights, cache, d_logits / len(targets))

    d_inputs = np.zeros_like(inputs)
    np.add.at(d_inputs, tokens, d_steps.mT)
    d_sums = np.split(d_inputs * (1 - inputs**2), len(batch_features), axis=1)
    for (kind, (word_ids, rows)), d_sum in zip(batch_features.items(), d_sums):
        gradients[kind] = np.zeros_like(weights[kind])
        np.add.at(gradients[kind], rows, d_sum[word_ids])
    return gradients


def _init_model(
    windowed: WindowedTexts, labels: np.ndarray, rng: np.random.Generator
) -> Model:
    """Select the vocabulary and initialize discriminative embeddings in a shared direction.

    A toxic text has few toxic words. With random embeddings for every word, the network would
    memorise a few hundred labels before learning those words.
    """
    doc_frequencies = _count_document_frequencies(windowed, labels)
    priors_by_kind = {"word": {}, "gram": {}}
    for kind, word_ids, values in _extract_features(windowed.spellings):
        codes, distinct = pd.factorize(values)
        feature_counts = np.array(
            [np.bincount(codes, counts[word_ids]) for counts in doc_frequencies]
        )
        if kind == "word":
            most_frequent = np.argsort(-feature_counts.sum(axis=0), kind="stable")[
                :NUM_COMMON_WORDS
            ]
            priors_by_kind[kind] |= dict.fromkeys(distinct[most_frequent], 0.0)
        selected = _select_discriminative_features(feature_counts)
        toxic_ratio = feature_counts[1, selected] / (
            feature_counts[:, selected].sum(axis=0) + 1
        )
        priors_by_kind[kind] |= zip(distinct[selected], 0.15 * toxic_ratio**4)

    weights = init_weights(len(priors_by_kind) * EMBEDDING, HIDDEN, rng)
    for kind, priors in priors_by_kind.items():
        weights[kind] = rng.normal(0, 0.01, (len(priors), EMBEDDING)).astype(np.float32)
        weights[kind] += np.fromiter(priors.values(), np.float32)[:, None]
    return Model(
        {kind: np.fromiter(keys, np.uint64) for kind, keys in priors_by_kind.items()},
        weights,
    )


def _count_document_frequencies(
    windowed: WindowedTexts, labels: np.ndarray
) -> np.ndarray:
    """Count the clean (row 0) and toxic (row 1) texts that use each word in a new trigram context.

    Otherwise, near duplicates of one toxic text would make all of its harmless words look toxic.
    """
    frequencies = np.zeros((2, len(windowed.spellings)))
    context_hashes = compute_rolling_hashes(
        np.pad(windowed.tokens, 1).astype(np.uint64), 3
    )
    token_labels = np.repeat(labels, np.diff(windowed.word_bounds)).astype(np.uint64)
    is_new = ~pd.Index(context_hashes ^ token_labels).duplicated()
    for label, span in zip(
        labels, map(slice, windowed.word_bounds, windowed.word_bounds[1:])
    ):
        frequencies[int(label), windowed.tokens[span][is_new[span]]] += 1
    return frequencies


def _select_discriminative_features(feature_counts: np.ndarray) -> np.ndarray:
    """Return the indices of the features significantly associated with the toxic class.

    Features are ranked by the log-likelihood ratio of a 90% toxic rate against the base rate. The
    cutoff is about the log of the number of features, the best ratio expected by chance alone.
    """
    clean_counts, toxic_counts = feature_counts
    base_rate = (toxic_counts.sum() + 1) / (feature_counts.sum() + 2)
    llr = toxic_counts * np.log(0.9 / base_rate) + clean_counts * np.log(
        0.1 / (1 - base_rate)
    )
    top_features = np.argsort(-llr, kind="stable")[:MAX_DISCRIMINATIVE_FEATURES]
    return top_features[llr[top_features] > np.log1p(len(llr))]
