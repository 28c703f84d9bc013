"""Run the training-data operators on a directory of Parquet tables, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from feedmill.llm import (
    chats,
    decontamination,
    extraction,
    packing,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from feedmill.llm.url_filters import ALLOW, BLOCK, Rule

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

# Site-specific rules, which take precedence over the general patterns below.
SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Host names typical of gambling, pill, adult, spam and tracking sites, and paths without prose.
BLOCKED_HOSTS = (
    "*casino*",
    "*-bets.*",
    "*-pills.*",
    "adult-?.*",
    "*porn*",
    "spam-*",
    "ads-*",
)
BLOCKED_PATHS = ("*/wp-admin/", "*/wp-login.php", "*/cgi-bin/", "/cart/", "/checkout/")
GENERAL_RULES = (
    *(Rule(BLOCK, host) for host in BLOCKED_HOSTS),
    *(Rule(BLOCK, "*", path) for path in BLOCKED_PATHS),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out to test the toxicity classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Train the toxicity classifier on the labelled documents that are not ``held_out``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train(docs, labels.filter(~held_out()))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's sequence and offset, with a checksum in place of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source's thresholds."""
    evaluated = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "outliers")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, excluding any that is a prefix of another."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(WORD_PIECE_VOCABULARY, tokenizer_dir)
    )
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_classifier(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each URL is allowed, and the deciding site ``rule`` or general ``pattern``."""
    pages = read_table(spark, data_dir, "pages")
    return url_filters.apply_url_rules(pages, SITE_RULES, GENERAL_RULES).select(
        "page_id",
        "host",
        "path",
        when(col("tier") == 0, col("rule")).alias("rule"),
        "verdict",
        when(col("tier") == 1, col("rule")).alias("pattern"),
    )
