"""Match URLs against many wildcard rules at once with a bit-parallel Shift-And automaton.

Every character of every rule is one bit of a state that spans as many 64-bit words as needed
(Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002). One shift and two masks per
URL character advance all rules together, so no rule can cause catastrophic backtracking.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from feedmill.llm.columns import apply_text_udf, build_struct_array, with_struct_fields
from feedmill.llm.runs import lengths_to_bounds

ALLOW, BLOCK = "allow", "block"

# Rules are matched against "." + host + "#" + path. Neither part can contain "#", so a wildcard
# in the host never matches into the path.
_HOST_PATH_SEPARATOR = "#"

# Number of 64-bit words of automaton state that a task processes per batch.
_STATE_WORDS = 2**16


class Rule(NamedTuple):
    """A URL rule that matches a host, including its subdomains, and a path prefix.

    In both parts, ``*`` matches any sequence of characters and ``?`` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""


class Automaton(NamedTuple):
    """Bit masks over all rule positions; each is an array of 64-bit words.

    ``accepts`` has a row for each code point of ``alphabet`` and a last row for all others.
    """

    alphabet: np.ndarray
    accepts: np.ndarray
    initial: np.ndarray
    loops: np.ndarray
    final: np.ndarray
    final_bits: np.ndarray


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (A-Z lowercased) and the path (no query). Both are empty without ``://``."""
    url, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    raw_host = regexp_extract(url, pattern, 1)
    host = translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)
    return host, regexp_extract(url, pattern, 2)


def apply_url_rules(
    pages: DataFrame, *tiers: Sequence[Rule], otherwise: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, its ``tier`` and ``verdict`` for each ``url``.

    The first tier with a matching rule takes precedence. Within a tier the longest rule wins, then
    the one listed first. If none matches, rule and tier are null and the verdict is ``otherwise``.
    A null URL or one without ``://`` has an empty host and path. Duplicate rows are preserved.
    """
    ranked_rules = [
        (tier, rule)
        for tier, rules in enumerate(tiers)
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    outcomes = build_struct_array(
        rule=pa.array(
            [*(rule.host + rule.path for _, rule in ranked_rules), None], pa.string()
        ),
        tier=pa.array([*(tier for tier, _ in ranked_rules), None], pa.int32()),
        verdict=[*(rule.verdict for _, rule in ranked_rules), otherwise],
    )
    globs = [
        f"*.{rule.host.encode().lower().decode()}{_HOST_PATH_SEPARATOR}{rule.path}*"
        for _, rule in ranked_rules
    ]
    automaton = compile_globs(globs)

    def match_batch(urls: list[bytes]) -> pa.Array:
        return outcomes.take(
            find_first_match(automaton, [url.decode(errors="replace") for url in urls])
        )

    host, path = parse_host_and_path("url")
    canonical_url = concat(lit("."), "host", lit(_HOST_PATH_SEPARATOR), "path")
    outcome = apply_text_udf(
        match_batch, canonical_url, "struct<rule: string, tier: int, verdict: string>"
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(parsed, outcome, ["rule", "tier", "verdict"])


def compile_globs(globs: Sequence[str]) -> Automaton:
    """Compile globs into a Shift-And automaton.

    Each glob gets a start bit and one bit per character, except that ``*`` adds a self-loop to the
    preceding bit.
    """
    initial, loops, final, wildcard_bits, literal_bits, bit = [], [], [], [], {}, -1
    for glob in globs:
        initial.append(bit := bit + 1)
        for character in glob:
            if character == "*":
                loops.append(bit)
            elif character == "?":
                wildcard_bits.append(bit := bit + 1)
            else:
                literal_bits.setdefault(ord(character), []).append(bit := bit + 1)
        final.append(bit)

    def build_mask(bits: list[int]) -> np.ndarray:
        flags = np.zeros(64 * (max(bit, 0) // 64 + 1), bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    alphabet = sorted(literal_bits)
    accepts = np.array(
        [
            *(build_mask(literal_bits[code] + wildcard_bits) for code in alphabet),
            build_mask(wildcard_bits),
        ]
    )
    return Automaton(
        np.array(alphabet, int),
        accepts,
        *map(build_mask, (initial, loops, final)),
        np.array(final, int),
    )


def find_first_match(automaton: Automaton, texts: Sequence[str]) -> np.ndarray:
    """Return the index of the first glob that fully matches each text, or the glob count if none."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    symbols = np.searchsorted(automaton.alphabet, code_points)
    symbols[np.append(automaton.alphabet, -1)[symbols] != code_points] = len(
        automaton.alphabet
    )
    lengths = np.fromiter(map(len, texts), int)
    starts = lengths_to_bounds(lengths)
    longest_first = np.argsort(-lengths)

    matches = np.empty(len(texts), int)
    batch_size = max(1, _STATE_WORDS // len(automaton.initial))
    for batch in np.split(longest_first, range(batch_size, len(texts), batch_size)):
        accepted = (
            _run_automaton(automaton, symbols, starts[batch], lengths[batch])
            & automaton.final
        )
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(batch)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        glob_index = np.searchsorted(automaton.final_bits, lowest_set_bit)
        matches[batch] = np.where(bits != 0, glob_index, len(automaton.final_bits))
    return matches


def _run_automaton(
    automaton: Automaton, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run all texts in lockstep and return their final states. Texts must be sorted longest first."""
    states = np.tile(automaton.initial, (len(starts), 1))
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for position, count in enumerate(active_counts):
        state = states[:count]
        shifted = state << 1
        shifted[:, 1:] |= state[:, :-1] >> 63
        shifted &= automaton.accepts[symbols[starts[:count] + position]]
        state &= automaton.loops
        state |= shifted
    return states
