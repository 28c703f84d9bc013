"""Sample documents for the operator tests. All text is synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc DOC_ row fields spans fences fingerprint root score n_words n_removed kept length "
    "count signal value rule host part digest piece salt _salt place probe dotted.name"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate five-letter words from an alphabet chosen to avoid accidental profanity."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeubfgkvyz", k=5)) for _ in range(num_words))


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


LONG_TEXT = random_text(1, 250_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n\v\f\r", "en", None, 6),
    (4, "x" * 70_000, None, "web", 70_000),
    (5, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (6, "Ünï\u00a0cödé \x00 字 🙂\u2028<|endoftext|>", "zh", "web", None),
    *[(7, random_text(2, 60), "en", "web", 359)] * 2,
    (7, random_text(3, 60), "en", "web", 359),
    (None, random_text(4, 60), "en", "web", 359),
    (None, random_text(5, 60), "en", "web", 359),
]
