"""Tests for the named queries on full generated tables, using brute-force and round-trip checks."""

import re
import zlib
from hashlib import sha256
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from feedmill.llm import queries, token_counts
from tests.llm import brute_force
from tests.support import values


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(generated_dir) -> dict[int, str]:
    return dict(read_stored_rows(generated_dir, "documents", "doc_id", "text"))


def test_main_texts_extracts_article_content(spark, generated_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        generated_dir, "pages", "page_id", "url", "html"
    ):
        article = "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert values(queries.main_texts(spark, generated_dir)) == expected


def test_repeat_removal(spark, generated_dir, texts):
    expected = [
        (
            doc_id,
            n := len(brute_force.words(text)),
            n - len(remaining),
            sha256_hex(" ".join(remaining)),
        )
        for (doc_id, text), remaining in zip(
            texts.items(), brute_force.remove_duplicate_ngrams(texts.values(), 35)
        )
    ]
    assert values(queries.repeat_removal(spark, generated_dir)) == expected
    assert any(0 < removed < total for _, total, removed, _ in expected)


def test_packed_pieces_contain_each_token_exactly_once(spark, generated_dir, texts):
    pieces = queries.packed_pieces(spark, generated_dir).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert set(pieces.doc_id) == set(texts)
    for doc_id, group in pieces.groupby("doc_id"):
        token_ids = tokenizer.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).ids + [2]
        assert [*group.start, len(token_ids)] == [0, *group.length.cumsum()]
        assert set(group.doc_tokens) == {len(token_ids)}
        chunks = np.split(np.array(token_ids, "<u4"), group.start.tolist()[1:])
        assert group.ids_crc32.tolist() == [zlib.crc32(chunk) for chunk in chunks]

    sequences = pieces.sort_values("offset").groupby("sequence_id")
    for _, group in sequences:
        assert group.offset.tolist() == [0, *group.length.cumsum()][:-1]
    assert sequences.length.sum().max() <= 4096
    assert pieces.length.sum() > 0.99 * 4096 * sequences.ngroups


def test_quality_verdicts(spark, generated_dir, texts):
    actual = values(queries.quality_verdicts(spark, generated_dir))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts.items()
    ]
    for _, n_words, _, _, _, n_repeat_words, base_failed, passed, _ in actual:
        assert base_failed == (n_words < 10 or 5 * n_repeat_words > n_words)
        assert not (base_failed and passed)

    passed = {row[0]: row[7] for row in actual if not row[6]}
    labels = [
        row
        for row in read_stored_rows(generated_dir, "labels", "doc_id", "quality")
        if row[0] in passed
    ]
    assert np.mean([passed[doc_id] for doc_id, label in labels if label == 1]) > 0.98
    assert np.mean([passed[doc_id] for doc_id, label in labels if label == 0]) < 0.1


def test_formatted_chats_contain_every_turn(spark, generated_dir):
    rendered = {}
    for conv_id, text in values(
        queries.formatted_chats(spark, generated_dir), "conv_id", "text"
    ):
        rendered[conv_id] = rendered.get(conv_id, "") + text
    for conv_id, role, text in read_stored_rows(
        generated_dir, "conversations", "conv_id", "role", "text"
    ):
        turn = f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        assert turn in rendered.get(conv_id, "") or any(
            turn in chat for chat in rendered.values()
        )


def test_word_piece_counts_match_reference_tokenizer(spark, generated_dir, texts):
    path = queries.resolve_tokenizer_path(queries.WORD_PIECE_VOCABULARY)
    start_pieces, continuation_pieces = token_counts.read_vocabulary(path)
    pieces = [
        "\tunknown",
        *start_pieces,
        *(f" {piece}" for piece in continuation_pieces),
    ]
    model = models.WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        unk_token=pieces[0],
        continuing_subword_prefix=" ",
        max_input_chars_per_word=10**6,
    )
    expected = []
    for doc_id, text in texts.items():
        words = brute_force.words(text)
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(token_ids), token_ids.count(0)))
    assert values(queries.word_piece_counts(spark, generated_dir)) == expected


def test_benchmark_overlap(spark, generated_dir, texts):
    items = read_stored_rows(generated_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n,
            matched,
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            0 < 20 * matched >= n,
        )
        for doc_id, (n, matched, item_ids) in zip(
            texts, brute_force.find_ngram_overlaps([*texts.values()], items)
        )
    ]
    assert values(queries.benchmark_overlap(spark, generated_dir)) == expected
    assert any(row[-1] for row in expected)


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == [
        doc_id for (doc_id,) in read_stored_rows(data_dir, "documents", "doc_id")
    ]
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores.doc_id
    ]
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()

    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.88
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.02


def test_simhash_groups(spark, generated_dir, texts):
    doc_ids = list(texts)
    fingerprints = [brute_force.simhash_fingerprint(text) for text in texts.values()]
    root_indices = brute_force.connected_components(fingerprints, 4)
    expected = [
        (i, f"{value:016x}", doc_ids[root])
        for i, value, root in zip(doc_ids, fingerprints, root_indices)
    ]
    assert values(queries.simhash_groups(spark, generated_dir)) == expected
    assert len(set(root_indices)) < len(set(fingerprints))


def test_url_verdicts(spark, generated_dir):
    pages = read_stored_rows(generated_dir, "pages", "page_id", "url")
    actual = values(queries.url_verdicts(spark, generated_dir))
    for (page_id, url), row in zip(pages, actual, strict=True):
        host, path, rule, verdict = brute_force.match_site_rule(url, queries.SITE_RULES)
        blocklist_match = re.search("casino|bets|pills|adult|spam|ads-", host)
        assert row[:5] == (
            page_id,
            host,
            path,
            rule,
            verdict or ("block" if blocklist_match else "allow"),
        )
