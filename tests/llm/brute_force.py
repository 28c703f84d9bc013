"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def remove_duplicate_ngrams(texts: list[str | None], n: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that repeats in the corpus."""
    counts = Counter(ngram for text in texts for ngram in ngrams(words(text), n))
    results = []
    for tokens in map(words, texts):
        starts = [i for i, ngram in enumerate(ngrams(tokens, n)) if counts[ngram] > 1]
        duplicate_positions = {i + offset for i in starts for offset in range(n)}
        results.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return results


def simhash_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(lower(text))
    shingles = ngrams(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(values), -1)
    for start in range(len(values)):
        stack = [start] if labels[start] < 0 else []
        while stack:
            neighbor_mask = (
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            ) & (labels < 0)
            labels[neighbor_mask] = start
            stack += np.flatnonzero(neighbor_mask).tolist()
    return labels.tolist()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_ngram_overlaps(
    texts: list[str | None], items: list[tuple], n: int = 13
) -> list[tuple]:
    """Return (word count, matched word count, matching benchmark item IDs) for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := plain_words(text):
            for ngram in ngrams(tokens, min(n, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for tokens in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for i, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(tokens), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(tokens) - len(remove_duplicate_ngrams([text], 5)[0]),
    )


def match_site_rule(url: str | None, rules) -> tuple:
    """Return the URL's host and path, plus the longest matching rule and its verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )
