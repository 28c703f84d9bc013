"""Tests for the longest-match automaton, checked against naive greedy WordPiece tokenization."""

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from feedmill.llm import token_counts
from feedmill.llm.token_counts import Vocabulary
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import values

VOCABULARIES = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def count_greedy_tokens(vocabulary: Vocabulary, word: str) -> int:
    count, offset = 0, 0
    while offset < len(word):
        candidates = vocabulary.continuing if count else vocabulary.starting
        match_lengths = [
            len(piece) for piece in candidates if word.startswith(piece, offset)
        ]
        if not match_lengths:
            return 0
        count, offset = count + 1, offset + max(match_lengths)
    return count


@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=20),
)
def test_counts_match_greedy_tokenization(start_pieces, continuation_pieces, words):
    for letters in (set(), set("ab")):
        vocabulary = Vocabulary(start_pieces | letters, continuation_pieces | letters)
        automaton = token_counts.build_automaton(vocabulary)
        for word in words:
            assert token_counts.count_word_pieces(
                automaton, word
            ) == count_greedy_tokens(vocabulary, word)


def test_reads_vocabulary_from_text_and_json_files(tmp_path):
    pieces = ["[UNK]", "un", "##able"]
    (tmp_path / "pieces.txt").write_text("\n".join(pieces))
    model = models.WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    Tokenizer(model).save(str(tmp_path / "pieces.json"))
    for file_name in ("pieces.txt", "pieces.json"):
        assert token_counts.read_vocabulary(str(tmp_path / file_name)) == (
            ["[UNK]", "un"],
            ["able"],
        )


def test_handles_edge_case_rows(odd_documents):
    vocabulary = Vocabulary([*"aeubfgkvy", "xx"], [*"aeubfgkvyz", "x", "xxx", "yz"])
    expected = []
    for row in EDGE_CASE_ROWS:
        counts = [
            count_greedy_tokens(vocabulary, word) for word in brute_force.words(row[1])
        ]
        expected.append(
            (len(counts), sum(counts) + counts.count(0), counts.count(0), "mine")
        )
    counts_df = token_counts.count_tokens(odd_documents, vocabulary)
    assert values(counts_df, "n_words", "n_tokens", "n_unknown", "fields") == sorted(
        expected
    )
    assert values(token_counts.count_tokens(odd_documents.limit(0), vocabulary)) == []
