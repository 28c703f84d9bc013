"""Batch tokenization with a word cache, producing the same ids as the underlying tokenizer.

A tokenizer that discards whitespace encodes each word independently, so a task can encode a word
once and cache the result. Most cache misses are plain words, which go directly to the tokenizer's
model. Support for each optimization is checked at load time; tokenizers that support neither fall
back to encoding whole texts.
"""

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from feedmill.llm.runs import concat_ranges, sum_runs
from feedmill.llm.words import Words

# A task clears its cache once the cached words and token ids exceed this size.
REMEMBERED_BYTES = 48 * 2**20
WORDS_PER_BATCH = 128

# The cache is direct-mapped by word hash. A word evicted by a collision is encoded again.
SLOTS = 2**22

# A plain word in UTF-8: ASCII and Latin-1 letters with optional trailing punctuation.
_PUNCTUATION_REGEX = "[.,:;!?]"
_PLAIN_WORD_REGEX = (
    rf"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+{_PUNCTUATION_REGEX}*$"
)

# The representation of a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"


class Vocabulary(NamedTuple):
    """A tokenizer and the metadata for its fast paths, or None for those it does not support.

    ``gap_id`` is the id of a separator token added for the space between words. ``ends_word`` is a
    mask, indexed by token id, of the tokens that end a word or its trailing punctuation.
    """

    tokenizer: Tokenizer
    gap_id: int | None = None
    ends_word: np.ndarray | None = None


def load_vocabulary(path: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = " One two,\t3 \n\n(four)\r\v\fit's  "
    if not np.array_equal(
        _encode_texts(tokenizer, [sample]), _encode_texts(tokenizer, sample.split())
    ):
        return Vocabulary(tokenizer)
    word_end_mask = _build_word_end_mask(tokenizer)
    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    return Vocabulary(tokenizer, tokenizer.token_to_id(" "), word_end_mask)


class Encoder:
    """Per-task text encoder with a word-level cache."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._gap_id, self._ends_word = vocabulary
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._gap_id is None:
            encoded = [
                _encode_texts(self._tokenizer, [text.decode(errors="replace")])
                for text in texts
            ]
            counts = np.fromiter(map(len, encoded), np.int64)
            return np.concatenate([np.empty(0, np.uint32), *encoded]), counts
        words = Words(texts)
        distinct_words, inverse_indices = words.distinct()
        entries = self._entries(distinct_words)
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts)[inverse_indices]
        return self._known_ids[
            concat_ranges(starts[inverse_indices], lengths)
        ], sum_runs(lengths, words.bounds)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays([0, len(distinct_words)], distinct_words), b" "
        )
        slots = Words(joined_words.to_pylist()).hashes() % SLOTS
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._known.take(entries), distinct_words)
        ).to_numpy()
        is_plain = _matches_regex(distinct_words.take(misses), _PLAIN_WORD_REGEX) & (
            self._ends_word is not None
        )
        for indices, encode in (
            (misses[is_plain], self._plain_words),
            (misses[~is_plain], self._any_words),
        ):
            if len(indices):
                words = distinct_words.take(indices)
                ids, end_offsets = encode(words.to_numpy(zero_copy_only=False).tolist())
                entries[indices] = self._slots[slots[indices]] = len(
                    self._known
                ) + np.arange(len(indices))
                self._known = pa.concat_arrays([self._known, words])
                self._bounds = np.concatenate(
                    [self._bounds, len(self._known_ids) + end_offsets]
                )
                self._known_ids = np.concatenate([self._known_ids, ids])
        return entries

    def _any_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each word."""
        ids = _encode_texts(self._tokenizer, _join_word_batches(words))
        is_separator = ids == self._gap_id
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words))

    def _plain_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_plain_words(self._tokenizer, words)
        pretoken_counts = 1 + _matches_regex(pa.array(words), _PUNCTUATION_REGEX)
        return (
            ids,
            np.flatnonzero(self._ends_word[ids])[np.cumsum(pretoken_counts) - 1] + 1,
        )

    def _forget(self) -> None:
        """Clear the cache by pointing every slot at the empty word, a sentinel no text contains."""
        self._slots, self._known = np.zeros(SLOTS, np.int32), pa.array([b""])
        self._known_ids, self._bounds = np.empty(0, np.uint32), np.zeros(2, np.int64)


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return ``Vocabulary.ends_word``, or None if the plain-word fast path is unsupported.

    The model must have an end-of-word suffix and encode plain words as the full tokenizer does.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    endings = [*map(chr, range(256)), "...", "?!", *added_tokens]
    samples = pa.array([*added_tokens, *(f"Ab{ending}" for ending in endings)]).cast(
        pa.binary()
    )
    samples = samples.filter(_matches_regex(samples, _PLAIN_WORD_REGEX)).to_pylist()
    if not suffix or _encode_plain_words(tokenizer, samples).tolist() != [
        *_encode_texts(tokenizer, _join_word_batches(samples))
    ]:
        return None
    vocab = tokenizer.get_vocab()
    word_end_mask = np.zeros(max(vocab.values()) + 1, bool)
    word_end_mask[list(vocab.values())] = [token.endswith(suffix) for token in vocab]
    return word_end_mask


def _encode_plain_words(tokenizer: Tokenizer, words: list[bytes]) -> np.ndarray:
    """Encode plain words, which only need lowercasing and a split before trailing punctuation."""
    minimal_tokenizer = Tokenizer(tokenizer.model)
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    minimal_tokenizer.pre_tokenizer = Sequence(
        [byte_level, CharDelimiterSplit(_BYTE_LEVEL_SPACE)]
    )
    return _encode_texts(
        minimal_tokenizer,
        [
            re.sub(f"{_PUNCTUATION_REGEX}+", r" \g<0>", line.lower())
            for line in _join_word_batches(words)
        ],
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encoded), np.uint32
    )


def _join_word_batches(words: list[bytes]) -> list[str]:
    batches = (
        words[start : start + WORDS_PER_BATCH]
        for start in range(0, len(words), WORDS_PER_BATCH)
    )
    return [b" ".join(batch).decode(errors="replace") + " " for batch in batches]


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
