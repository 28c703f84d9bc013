"""Exact frequent itemset mining that handles heavily skewed basket sizes.

Each basket is split into blocks of items and pairs are generated per block pair, which spreads a
large basket across many tasks. Each item's largest baskets are skipped during pair generation: a
frequent pair has enough support without them to become a candidate, and only candidates are looked
up in them. The cost of a walk-in basket containing the whole catalogue is thus linear in its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    when,
    xxhash64,
)

from feedmill.functions.numbers import null_as_zero
from feedmill.operators.joins import salted_left_join, union_by_name
from feedmill.session import get_shuffle_partitions
from feedmill.storage.scratch import materialize, materialize_compact

BLOCK_ITEMS = 256
SKIPPED_BASKETS_PER_ITEM = 2

PAIR_COLUMNS = ["first", "second"]


class Baskets:
    """Baskets built from rows of non-null ``basket`` and ``item``. Duplicate rows are dropped."""

    def __init__(self, rows: DataFrame, block_items: int = BLOCK_ITEMS):
        self._block_items = block_items
        self._members = materialize_compact(rows.select("basket", "item").distinct())
        sizes = self._members.groupBy("basket").agg(count("*").alias("size"))
        self._sizes = materialize_compact(sizes)
        self.count = self._sizes.count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return _filter_by_min_support(self._members, ["item"], 1)

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return item pairs (``first`` < ``second``) in at least ``min_support`` ``baskets``."""
        return self._pairs_and_occurrences(min_support)[0]

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all sorted sets of two or more ``items`` in at least ``min_support`` ``baskets``.

        Each occurrence of a frequent itemset is extended with the frequent pairs that start with
        its last item in the same basket. Only occurrences of frequent itemsets are materialized.
        """
        pairs, occurrences = self._pairs_and_occurrences(min_support)
        pairs = materialize(pairs)
        pair_occurrences = materialize(occurrences.join(pairs, PAIR_COLUMNS, "semi"))
        levels = [pairs.select(array(PAIR_COLUMNS).alias("items"), "baskets")]
        occurrences = pair_occurrences.select(
            "basket", array(PAIR_COLUMNS).alias("items")
        )
        while True:
            extended = (
                occurrences.withColumn("first", element_at("items", -1))
                .join(pair_occurrences, ["basket", "first"])
                .select("basket", array_append("items", col("second")).alias("items"))
            )
            levels.append(
                materialize(_filter_by_min_support(extended, ["items"], min_support))
            )
            if levels[-1].isEmpty():
                return union_by_name(levels)
            occurrences = materialize(extended.join(levels[-1], "items", "semi"))

    def _pairs_and_occurrences(self, min_support: int) -> tuple[DataFrame, DataFrame]:
        """Return frequent pairs and per-``basket`` occurrences, which may include infrequent pairs."""
        frequent_items = _filter_by_min_support(self._members, ["item"], min_support)
        sizes = self._sizes.filter("size > 1")
        members = salted_left_join(
            self._members, sizes, ["basket"], "item", frequent_only=True
        )
        members = materialize_compact(members.dropna(subset="size"))
        members = salted_left_join(
            members, frequent_items, ["item"], "basket", frequent_only=True
        )
        members = materialize_compact(members.dropna(subset="baskets").drop("baskets"))

        # Of the baskets that two items share, at most this many are skipped across both items.
        max_skipped = min(SKIPPED_BASKETS_PER_ITEM, min_support - 1)
        size_rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "basket")
        )
        skipped = members.select("basket", "item", size_rank.alias("place"))
        skipped = materialize(skipped.filter(col("place") <= max_skipped).drop("place"))

        generated = generate_item_pairs(
            members.join(skipped, ["basket", "item"], "anti"), self._block_items
        )
        candidates = materialize(
            _filter_by_min_support(generated, PAIR_COLUMNS, min_support - max_skipped)
        )
        recovered = materialize(
            _find_pairs_in_skipped_baskets(
                candidates.select(PAIR_COLUMNS), skipped, members
            )
        )
        pairs = (
            candidates.join(
                recovered.groupBy(PAIR_COLUMNS).count(), PAIR_COLUMNS, "left"
            )
            .select(
                *PAIR_COLUMNS, (col("baskets") + null_as_zero("count")).alias("baskets")
            )
            .filter(col("baskets") >= min_support)
        )
        return pairs, generated.unionByName(recovered)


def generate_item_pairs(
    members: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Generate each basket's ascending item pairs from rows of ``basket``, ``item`` and ``size``.

    Each item is replicated to one cell per pairing of its own block with a partner block. A cell
    thus holds the items of two blocks and generates only the pairs between them.
    """
    num_blocks = ceil(col("size") / block_items)
    block, partner = col("block"), col("partner")
    cell_key = ["basket", least(block, partner), greatest(block, partner)]
    return (
        members.withColumn("block", pmod(xxhash64("item"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("cell", xxhash64(*cell_key))
        .repartition(get_shuffle_partitions(members), "cell")
        .groupBy("cell", *cell_key)
        .agg(
            collect_list(when(block <= partner, col("item"))).alias("ones"),
            collect_list(when(block >= partner, col("item"))).alias("others"),
            F.max(block != partner).alias("two_blocks"),
        )
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter("two_blocks OR one < other")
        .select("basket", least("one", "other"), greatest("one", "other"))
        .toDF("basket", *PAIR_COLUMNS)
    )


def _filter_by_min_support(
    occurrences: DataFrame, key_columns: list[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(key_columns).agg(count("*").alias("baskets"))
    return counts.filter(col("baskets") >= min_support)


def _find_pairs_in_skipped_baskets(
    pairs: DataFrame, skipped: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each pair with every ``basket`` that contains it and was skipped for either item."""
    skipped_by_item = skipped.groupBy(col("item").alias("own")).agg(
        collect_list("basket").alias("spared")
    )
    directed_pairs = pairs.select(
        "*", stack(lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias("own", "item")
    )
    return (
        salted_left_join(
            directed_pairs, skipped_by_item, ["own"], "item", frequent_only=True
        )
        .select(explode("spared").alias("basket"), "item", *PAIR_COLUMNS)
        .join(members, ["basket", "item"], "semi")
        .drop("item")
        .distinct()
    )
