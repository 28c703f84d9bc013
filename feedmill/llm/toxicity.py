"""Train the toxicity classifier on a bounded labelled sample and score entire corpora.

The vocabulary size is capped, so the model is under a megabyte and is shipped in the task closure.
Scoring evaluates every window of every text within its partition, without a shuffle.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from feedmill.llm.columns import apply_text_udf, encode_utf8
from feedmill.llm.toxicity_model import Model, fit, score
from feedmill.operators.joins import union_by_name
from feedmill.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Per-label limits on the number of texts and total bytes in the training sample.
MAX_TEXTS_PER_LABEL = 2500
MAX_BYTES_PER_LABEL = 6 * 2**20


def train(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = MAX_TEXTS_PER_LABEL,
    bytes_per_label: int = MAX_BYTES_PER_LABEL,
) -> Model:
    """Fit the classifier on full texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    For each label, texts are sampled in id hash order until either limit is reached. Other labels,
    null ids and texts over the byte limit are ignored, and identical texts are deduplicated. If
    either class has no texts, the model scores everything 0.
    """
    id_hash = xxhash64("doc_id")
    labels = labels.select("doc_id", col("toxic").cast("int"))
    sampled_labels = union_by_name(
        labels.filter(col("toxic") == label).orderBy(id_hash).limit(texts_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    texts = texts.join(broadcast(sampled_labels), "doc_id").filter(
        length("text") <= bytes_per_label
    )
    with scratch_scope():
        texts = materialize(texts.withColumn("digest", xxhash64("text")))
        sizes = texts.groupBy("toxic", "digest").agg(
            F.min(id_hash).alias("order"), F.max(length("text")).alias("size")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("order", "digest")
        )
        within_limit = sizes.withColumn("spent", cumulative_bytes).filter(
            col("spent") <= bytes_per_label
        )
        sample = texts.join(within_limit, ["toxic", "digest"], "left_semi").select(
            "toxic", "text"
        )
        sample = sample.distinct().orderBy("text", "toxic").toArrow()
    return fit(sample["text"].to_pylist(), sample["toxic"].to_numpy())


def score_documents(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on ``text``, and duplicate rows are preserved. A null text, or one
    without letters or digits, scores 0.
    """
    scored = docs.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, without adding columns."""
    return docs.filter(_build_score_column(model) < threshold)


def _build_score_column(model: Model) -> Column:
    return apply_text_udf(
        partial(_score_batch, model), "text", "double", chunk_bytes=2 * 2**20
    )


def _score_batch(model: Model, texts: list[bytes]) -> pa.Array:
    # Round off floating-point noise, which depends on how the windows are batched.
    return pa.array(score(model, texts).round(5))
