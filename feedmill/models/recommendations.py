"""Recommend products to each customer using popularity and item-to-item affinity.

A product's score for a customer is the maximum of its overall popularity and its affinities to
the customer's purchased (seed) products, each weighted by their preference for that seed. Affinity
is computed from adjacent products in purchase histories, which yields two pairs per purchase
instead of all pairs in a history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmill.functions.numbers import null_as_zero
from feedmill.operators.joins import salted_left_join, union_by_name
from feedmill.operators.ranking import add_running_totals
from feedmill.plans.silver import filter_purchases
from feedmill.session import estimate_task_count
from feedmill.storage.scratch import materialize, materialize_compact

# A single co-occurrence is treated as noise and subtracted from every pair count.
CHANCE_COOCCURRENCES = 1

# Pseudo-count added to the denominator to shrink the affinities of rarely purchased products.
AFFINITY_DAMPING = 100

# Ranked lists are joined to customers in pages of this many entries instead of row by row.
PLACES_PER_PAGE = 32

# Number of best-seller ranks to broadcast; all other products are treated as having the next rank.
KNOWN_PLACES = 10_000

# Purchase histories are split into chunks of this many steps to find adjacent products.
STEPS_PER_STRETCH = 4096

# Number of top entries per affinity list scored in the first pass, used to prune the rest.
CLOSEST_PLACES = 2

# Candidates are ranked in shards, one per this many purchased products, with many shards per task.
PRODUCTS_PER_SHARD = 4096
PRODUCTS_PER_TASK = 200_000

CUSTOMER_KEY = ("customer_id", "shards")


def recommend(sales: DataFrame, cutoff: date, offers: int = 10) -> DataFrame:
    """Return each customer's top-scoring products, excluding those purchased before ``cutoff``."""
    history = materialize_compact(_build_purchase_histories(sales, cutoff))
    buyer_counts = materialize(
        history.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    affinities = materialize(_compute_affinities(history, buyer_counts))
    seeds = materialize_compact(_get_seed_products(history, affinities, offers))
    nearest = seeds.select(*CUSTOMER_KEY, "liking", inline("closest"))
    nearest = nearest.withColumn("score", col("liking") * col("score"))
    first_pass = _best_unowned(
        [_get_popular_candidates(history, buyer_counts, offers), nearest],
        history,
        offers,
    )
    related = _get_related_candidates(seeds, affinities, first_pass, offers)
    return _best_unowned([first_pass, related], history, offers).drop("shards")


def _best_unowned(
    candidates: Sequence[DataFrame], history: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's top ``offers`` candidates, excluding purchased products.

    All shards are ranked in one shuffle. Only the top rows of multi-shard customers are re-ranked.
    """

    def select_top_offers(scores: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(
            desc("score"), "product_id"
        )
        ranked = scores.withColumn("offer_rank", row_number().over(window))
        return ranked.filter(col("offer_rank") <= offers).select(
            *CUSTOMER_KEY, "offer_rank", "product_id", "score"
        )

    scored = (df.select(*CUSTOMER_KEY, "product_id", "score") for df in candidates)
    purchased = history.select(*CUSTOMER_KEY, "product_id", lit(True).alias("owned"))
    scores = (
        union_by_name([*scored, purchased])
        .withColumn("shard", pmod(xxhash64("product_id"), col("shards")))
        .repartition(
            estimate_task_count(history, PRODUCTS_PER_TASK), "customer_id", "shard"
        )
        .groupBy(*CUSTOMER_KEY, "shard", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(isnull("owned"))
    )
    top_per_shard = materialize_compact(
        select_top_offers(scores, "customer_id", "shard")
    )
    return top_per_shard.filter("shards = 1").union(
        select_top_offers(top_per_shard.filter("shards > 1"), "customer_id")
    )


def _build_purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Assign each customer's products a sequence number, ``step``, by last purchase date.

    Numbering is range-partitioned to spread the skewed walk-in account's history across tasks.
    """
    purchases = filter_purchases(sales).filter(col("sale_date") < cutoff)
    products = purchases.groupBy("customer_id", "product_id").agg(
        F.max("sale_date").alias("day"), count("*").alias("lines")
    )
    order = [col("day"), xxhash64("customer_id", "product_id"), col("product_id")]
    amounts = {"step": lit(1), "bought": col("lines")}
    history = add_running_totals(products, order, amounts, ["customer_id"]).drop(
        "day", "bought"
    )
    return history.withColumn("shards", ceil(col("step_overall") / PRODUCTS_PER_SHARD))


def _adjacent_product_pairs(history: DataFrame) -> DataFrame:
    """Return all pairs of consecutive products in each history, with the smaller ID in ``one``.

    Chunks overlap by one step so that no pair is lost at a chunk boundary.
    """
    chunk_ids = (floor((col("step") - offset) / STEPS_PER_STRETCH) for offset in (0, 1))
    window = Window.partitionBy("customer_id", "stretch").orderBy("step")
    return (
        history.withColumn("stretch", explode(array_distinct(array(*chunk_ids))))
        .withColumn("next", lead("product_id").over(window))
        .dropna(subset="next")
        .select(least("product_id", "next"), greatest("product_id", "next"))
        .toDF("one", "other")
    )


def _compute_affinities(history: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Score each ``liked`` product's neighbours by co-occurrence share; ``place`` is the rank."""
    pair_counts = _adjacent_product_pairs(history).groupBy("one", "other").count()
    directed_pairs = stack(lit(2), "one", "other", "other", "one").alias(
        "product_id", "neighbour"
    )
    pair_counts = materialize(
        pair_counts.filter(col("count") > CHANCE_COOCCURRENCES).select(
            directed_pairs, "count"
        )
    )
    score = (col("count") - CHANCE_COOCCURRENCES) / (
        2 * col("buyers") + AFFINITY_DAMPING
    )
    scored = salted_left_join(
        pair_counts, buyer_counts, ["product_id"], "neighbour", frequent_only=True
    ).select(
        col("product_id").alias("liked"),
        col("neighbour").alias("product_id"),
        score.alias("score"),
    )
    order = [desc("score"), asc("product_id")]
    return add_running_totals(scored, order, {"place": lit(1)}, ["liked"])


def _get_seed_products(
    history: DataFrame, affinities: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's purchased products that have affinities.

    ``closest`` holds the top neighbours and ``next_score`` the highest remaining affinity. As with
    popularity, a ``depth`` of n + ``offers`` entries per list is enough for n purchased products.
    """
    is_nearest = col("place") <= CLOSEST_PLACES
    top_neighbours = (
        affinities.filter(col("place") <= CLOSEST_PLACES + 1)
        .groupBy("liked", "place_overall")
        .agg(
            collect_list(when(is_nearest, struct("product_id", "score"))).alias(
                "closest"
            ),
            F.max(when(~is_nearest, col("score"))).alias("next_score"),
        )
    )
    purchased = history.withColumnRenamed("product_id", "liked")
    seeds = salted_left_join(
        purchased, top_neighbours, ["liked"], "customer_id", frequent_only=True
    )
    return seeds.dropna(subset="place_overall").select(
        *CUSTOMER_KEY,
        "liked",
        sqrt(col("lines") / col("bought_overall")).alias("liking"),
        least(col("step_overall") + offers, "place_overall").alias("depth"),
        "closest",
        "next_score",
    )


def _get_related_candidates(
    seeds: DataFrame, affinities: DataFrame, first: DataFrame, offers: int
) -> DataFrame:
    """Return the remaining neighbours of each customer's seeds that could still be recommended.

    Candidates are pruned below the threshold ``bar``, the lowest score in a full set of first-pass
    offers (``first``). That pass includes the nearest neighbours because popularity alone gives a
    weak threshold in a large catalogue. A list's affinities sum to less than one, so rank p scores
    under 1 / p and no rank beyond ``liking / bar`` can reach the threshold.
    """
    thresholds = first.filter(col("offer_rank") == offers).selectExpr(
        "customer_id", "score AS bar"
    )
    expandable_seeds = seeds.filter(isnotnull("next_score"))
    depth = least("depth", ceil(try_divide("liking", "bar")))
    requests = (
        salted_left_join(
            expandable_seeds, thresholds, ["customer_id"], "liked", frequent_only=True
        )
        .withColumn("bar", null_as_zero("bar"))
        .filter(col("liking") * col("next_score") >= col("bar"))
        .select(*CUSTOMER_KEY, "liked", "liking", "bar", depth.alias("depth"))
    )
    return (
        _join_top_ranked(materialize_compact(requests), affinities, ["liked"])
        .withColumn("score", col("liking") * col("score"))
        .filter((col("place") > CLOSEST_PLACES) & (col("score") >= col("bar")))
    )


def _get_popular_candidates(
    history: DataFrame, buyer_counts: DataFrame, offers: int
) -> DataFrame:
    """Return the most popular products per customer, down to the lowest rank that could qualify.

    For a customer with n purchased products, the top n + ``offers`` contain enough new ones, so
    the cost scales with history size while the result matches scoring the whole catalogue. Only
    the purchased products ranked within that range need to be skipped and add to the depth.
    """
    amounts = {"place": lit(1), "bought": col("buyers")}
    ranked = materialize(
        add_running_totals(buyer_counts, [desc("buyers"), asc("product_id")], amounts)
    )
    score = col("buyers") / (col("bought_overall") + AFFINITY_DAMPING)
    top_ranks = broadcast(
        ranked.filter(col("place") <= KNOWN_PLACES).select("product_id", "place")
    )
    purchased = history.join(top_ranks, "product_id", "left")
    in_rank_range = (
        coalesce("place", lit(KNOWN_PLACES + 1)) <= col("step_overall") + offers
    )
    by_customer = purchased.filter(in_rank_range | (col("step") == 1)).groupBy(
        *CUSTOMER_KEY
    )
    requests = materialize(
        by_customer.agg((count_if(in_rank_range) + offers).alias("depth"))
    )
    return _join_top_ranked(requests, ranked.withColumn("score", score))


def _join_top_ranked(
    requests: DataFrame, ranked: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Join each request to the top ``depth`` products and scores in the list for its ``key``."""

    def page_index(rank_column: str) -> Column:
        return floor((col(rank_column) - 1) / PLACES_PER_PAGE)

    entries = collect_list(struct("place", "product_id", "score")).alias("entries")
    pages = ranked.groupBy(*key, page_index("place").alias("page")).agg(entries)
    page_requests = requests.withColumn(
        "page", explode(sequence(lit(0), page_index("depth")))
    )
    return (
        salted_left_join(
            page_requests, pages, [*key, "page"], "customer_id", frequent_only=True
        )
        .select(*requests.columns, inline_outer("entries"))
        .filter(col("place") <= col("depth"))
    )
