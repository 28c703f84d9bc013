"""Tests comparing the encoder's fast paths with the reference tokenizer."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from feedmill.llm.encoding import Encoder, Vocabulary, load_vocabulary
from feedmill.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.samples import random_text

FRAGMENTS = [*"aZéÉßÿ×÷Σİ.,!?'7$ \n ́K", "the", "'s", " ", " ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@cache
def loaded(path: str) -> tuple[Vocabulary, Tokenizer]:
    return load_vocabulary(path), Tokenizer.from_file(path)


def assert_encoding_matches_tokenizer(path: str, texts: list[str]) -> None:
    vocabulary, tokenizer = loaded(path)
    ids, counts = Encoder(vocabulary).encode([text.encode() for text in texts])
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, texts):
    assert_encoding_matches_tokenizer(resolve_tokenizer_path(name), texts)


@pytest.mark.parametrize("size", [1, 64, 2**12])
@pytest.mark.parametrize("limit", ["SLOTS", "REMEMBERED_BYTES"])
def test_token_ids_are_independent_of_cache_size(monkeypatch, limit, size):
    monkeypatch.setattr(f"feedmill.llm.encoding.{limit}", size)
    vocabulary, tokenizer = loaded(resolve_tokenizer_path(PACKING_TOKENIZER))
    encoder = Encoder(vocabulary)
    for text in (f"{random_text(seed % 3, 200)} No.{seed}" for seed in range(9)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()])[0].tolist() == expected


def test_packing_tokenizer_supports_both_fast_paths():
    assert loaded(resolve_tokenizer_path(PACKING_TOKENIZER))[0].ends_word is not None


@pytest.mark.parametrize("change", ["keeps capitals", "has an added word"])
def test_disables_word_fast_path_for_incompatible_tokenizer(tmp_path, change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    path = tmp_path / "own.json"
    if change == "keeps capitals":
        tokenizer.normalizer = normalizers.NFC()
    else:
        tokenizer.add_tokens(["zork"])
    tokenizer.save(str(path))
    assert loaded(str(path))[0].ends_word is None
    assert_encoding_matches_tokenizer(str(path), ["The Zorks unzorked, Émile!"])
