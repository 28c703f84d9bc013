"""Predict product categories from the words in product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    upper,
)

from feedmill.functions.text import empty_as_null
from feedmill.operators.joins import look_up, salted_left_join, union_by_name
from feedmill.storage.scratch import materialize

# Pseudo-count added for each word, distributed across categories according to their priors.
SMOOTHING = 2.0


def predict_categories(inventory: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to products that have a name, using naive Bayes on the name.

    The model consists only of counts, so subtracting a product's own counts gives an exact
    leave-one-out prediction. The vendor's category for a product therefore does not leak into
    its prediction, which can be used to cross-check it.
    """
    named_products = inventory.filter(
        isnotnull("product_id") & (col("product_name") != "")
    )
    products = materialize(
        named_products.select("product_id", "product_name", "category")
    )
    names = products.withColumn("label", empty_as_null(col("category"))).drop(
        "category"
    )
    tokens = regexp_extract_all(lower(upper("product_name")), lit(r"[\p{L}\p{N}]+"), 0)
    words = names.select(
        "product_id", "label", explode(array_distinct(tokens)).alias("word")
    )
    scores = _score_categories(names, materialize(words))
    best_category = min_by("candidate", struct(-col("score"), "candidate"))
    predictions = scores.groupBy("product_id").agg(
        best_category.alias("predicted_category")
    )
    return products.join(predictions, "product_id", "left")


def _score_categories(names: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the log score of each ``candidate`` category that could rank first for a product.

    Candidates include all categories that share a word with the name. The rest are scored on
    their prior alone, so only the largest matters. The two largest are included because leaving
    out the product itself may shrink one of them.
    """
    candidate = col("label").alias("candidate")
    category_sizes = (
        names.dropna(subset="label").groupBy(candidate).agg(count("*").alias("size"))
    )
    category_sizes = materialize(category_sizes)
    top_categories = (
        category_sizes.orderBy(desc("size"), "candidate")
        .limit(2)
        .agg(collect_list("candidate"))
    )
    labelled_words = words.dropna(subset="label")
    word_counts = labelled_words.groupBy("word", candidate).agg(
        count("*").alias("seen")
    )
    word_matches = salted_left_join(
        words, word_counts, ["word"], spread_by="product_id"
    )
    candidates = union_by_name(
        [
            word_matches.dropna(subset="candidate"),
            names.select(
                "product_id",
                "label",
                explode(top_categories.scalar()).alias("candidate"),
            ),
        ]
    )
    own_count = col("label").eqNullSafe(col("candidate")).cast("int")
    training_count = category_sizes.agg(F.sum("size")).scalar() - isnotnull(
        "label"
    ).cast("int")
    word_score = log1p((col("seen") - own_count) / (SMOOTHING * col("prior")))
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(log(F.max("prior")) + coalesce(F.sum(word_score), lit(0.0)), 9)
    return (
        look_up(candidates, category_sizes, ["candidate"])
        .filter(col("size") > own_count)
        .withColumn("prior", (col("size") - own_count) / training_count)
        .groupBy("product_id", "candidate")
        .agg(score.alias("score"))
    )
