"""Clean raw documents and pack them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the ``documents`` schema and drops
extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from feedmill.llm import decontamination, packing, queries, repeats, simhash, toxicity
from feedmill.session import build_session
from feedmill.storage.scratch import materialize_and_clean_shuffle

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.train_toxicity_classifier(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents that lose all their words."""
    has_removed_words = col("n_removed") > 0
    return (
        repeats.remove_repeats(docs.select(DOCUMENT_COLUMNS))
        .filter(~has_removed_words | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(has_removed_words, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence.

    ``packing.build_sequences`` assembles these rows into padded sequences.
    """
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills a sequence up"
    )
    args = parser.parse_args()
    packing.build_sequences(
        run(build_session(), args.tables), args.pad_id
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
