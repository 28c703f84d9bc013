"""Test generic operators against brute force on random rows with nulls, ties and a hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from feedmill.operators import pruning
from feedmill.operators.components import assign_group_ids
from feedmill.operators.itemsets import Baskets, generate_item_pairs
from feedmill.operators.joins import join_nulls_equal, look_up, salted_left_join
from feedmill.operators.medians import exact_medians
from feedmill.operators.ranking import Ranking, count_preceding_rows, add_running_totals
from feedmill.operators.survivors import (
    keep_first_per_key,
    latest_first,
    smallest_first,
)
from feedmill.operators.timelines import join_as_of
from feedmill.session import session_settings
from tests.support import values

SCHEMA = "id int, grp string, amount int, day date"
DAYS = [date(2024, 3, 1) + timedelta(offset) for offset in range(12)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    choices = (
        ["hot"] * 4 + ["a", "b", None],
        [None, 0, 0, 0, *range(-3, 9)],
        [None, *DAYS],
    )
    return [(row_id, *map(rng.choice, choices)) for row_id in range(300)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


def test_keep_first_per_key_returns_entire_top_ranked_row(frame, rows):
    def sort_key(row):
        row_id, _, amount, day = row
        return (
            day is None,
            -day.toordinal() if day else 0,
            amount is None,
            amount or 0,
            row_id,
        )

    ordering = struct(latest_first("day"), smallest_first("amount"), "id")
    expected = sorted(min(group, key=sort_key) for group in group_rows(rows).values())
    assert values(keep_first_per_key(frame, ["grp"], ordering)) == expected


def test_null_keys_match_only_in_null_safe_join(spark, frame, rows):
    lookup = spark.createDataFrame(
        [("a", "A"), (None, "none")], "grp string, name string"
    )
    group_sizes = Counter(row[1] for row in rows)
    standard, null_safe = (
        Counter(values(join(frame, lookup, ["grp"], "inner"), "name"))
        for join in (look_up, join_nulls_equal)
    )
    assert standard == {"A": group_sizes["a"]}
    assert null_safe == {"A": group_sizes["a"], "none": group_sizes[None]}


def test_medians(frame, rows):
    expected = {
        key: statistics.median(row[2] for row in group if row[2] is not None)
        for key, group in group_rows(rows).items()
    }
    assert (
        dict(values(exact_medians(frame, ["grp"], "amount"), "grp", "median"))
        == expected
    )


def test_running_totals_carry_across_range_partitions(frame, rows):
    amounts = {"total": coalesce("amount", lit(0))}
    totals = add_running_totals(frame, [desc("id")], amounts, within=["grp"])
    expected = [
        (
            row[0],
            sum(r[2] or 0 for r in group if r[0] >= row[0]),
            sum(r[2] or 0 for r in group),
        )
        for group in group_rows(rows).values()
        for row in group
    ]
    assert values(totals, "id", "total", "total_overall") == sorted(expected)


def test_count_preceding_rows_ranks_ties_equally_and_nulls_last(frame, rows):
    def count_before(row, group):
        return sum(
            r[2] is not None and (row[2] is None or r[2] < row[2]) for r in group
        )

    amount, groups = col("amount"), group_rows(rows)
    rankings = {"overall": Ranking(amount), "in_group": Ranking(amount, col("grp"))}
    expected = [
        (row[0], count_before(row, rows), count_before(row, groups[row[1]]))
        for row in rows
    ]
    assert values(count_preceding_rows(frame, rankings), "id", *rankings) == expected


def test_as_of_join_returns_latest_state_even_if_null(spark, frame, rows):
    states = [("hot", DAYS[2], "x"), ("hot", DAYS[5], None), ("hot", DAYS[8], "y")]
    states += [
        ("a", DAYS[11], "z"),
        ("a", None, "undated"),
        (None, DAYS[0], "nobody's"),
    ]

    def state_as_of(key, day):
        earlier = [
            s for s in states if key and day and s[0] == key and s[1] and s[1] <= day
        ]
        return max(earlier, key=lambda state: state[1])[2] if earlier else None

    states_df = spark.createDataFrame(states, "grp string, day date, state string")
    joined = join_as_of(frame, states_df, ["grp"], "day")
    assert values(joined, "id", "state") == [
        (row[0], state_as_of(row[1], row[3])) for row in rows
    ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    ids = list(range(260))
    random.Random(0).shuffle(ids)
    chain = ids[:100]
    hub = ids[100:250]
    isolated = ids[250:]
    keys = [
        (node, f"link{i + step}") for i, node in enumerate(chain) for step in (0, 1)
    ]
    keys += [(node, "hub") for node in hub * 2] + [(isolated[0], "alone")]
    labelled = assign_group_ids(
        spark.createDataFrame([(node,) for node in ids], "id int"),
        "id",
        spark.createDataFrame(keys, "id int, key string"),
    )
    groups = [chain, hub, *([node] for node in isolated)]
    assert dict(values(labelled)) == {
        node: min(group) for group in groups for node in group
    }


@pytest.mark.parametrize("block_items", [100, 4])
def test_frequent_itemsets_are_independent_of_block_size(spark, block_items):
    rng = random.Random(0)
    baskets = [rng.choices("abcdefghij", k=rng.choice([1, 2, 3, 9])) for _ in range(50)]
    baskets += [list("abcdefghijxy")] + [list("vwxyz")] * 3
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, len(set(basket)) + 1)
        for items in combinations(sorted(set(basket)), size)
    )
    frequent = {items: count for items, count in counts.items() if count >= 4}
    basket_items = [(i, item) for i, basket in enumerate(baskets) for item in basket]
    result = Baskets(
        spark.createDataFrame(basket_items, "basket int, item string"), block_items
    )
    pairs = sorted(
        (*items, count) for items, count in frequent.items() if len(items) == 2
    )
    assert result.count == len(baskets)
    assert values(result.frequent_pairs(4)) == pairs
    assert {
        tuple(items): count for items, count in values(result.frequent_sets(4))
    } == frequent


def test_large_basket_pairs_are_exact_and_distributed_across_partitions(spark):
    baskets = [
        range(2000),
        range(1000, 3000),
        range(1990, 4000),
        range(0, 4000, 2),
        [1, 1995],
    ]
    rows = [
        (i, item, len(basket)) for i, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "basket int, item int, size int")
    by_item = defaultdict(set)
    for basket_id, item, _ in rows:
        by_item[item].add(basket_id)
    frequent = sorted(item for item in by_item if len(by_item[item]) >= 4)
    pairs = [
        (*pair, len(by_item[pair[0]] & by_item[pair[1]]))
        for pair in combinations(frequent, 2)
    ]
    assert values(Baskets(df).frequent_pairs(4)) == [
        row for row in pairs if row[2] >= 4
    ]

    partitions = (
        generate_item_pairs(df.filter("basket = 0"))
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = values(partitions, "count")
    assert sum(partition_sizes) == 2000 * 1999 // 2
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    rows = spark.range(20_000).withColumn("key", when(col("id") % 10 > 0, "hot"))
    lookup = spark.createDataFrame([("hot", 1), (None, 2)], "key string, value int")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf | {"spark.sql.shuffle.partitions": "32"}):
        joined = salted_left_join(rows, lookup, ["key"], spread_by="id")
        assert values(joined.groupBy("value").count()) == [(1, 18_000), (2, 2_000)]
        partitions = joined.groupBy(spark_partition_id()).agg(
            F.count("value").alias("rows")
        )
        assert max(values(partitions, "rows")) < 4_000


def test_salted_join_spreads_hot_key_when_salting_only_frequent_keys(spark):
    rows = spark.range(20_000).withColumn("key", when(col("id") % 10 == 0, col("id")))
    lookup = spark.createDataFrame([(None, 1), (10, 2)], "key long, value int")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf | {"spark.sql.shuffle.partitions": "32"}):
        joined = salted_left_join(rows, lookup, ["key"], "id", frequent_only=True)
        assert values(joined.groupBy("value").count()) == [
            (None, 1_999),
            (1, 18_000),
            (2, 1),
        ]
        partitions = joined.groupBy(spark_partition_id()).agg(
            F.count("value").alias("rows")
        )
        assert max(values(partitions, "rows")) < 4_000


@pytest.mark.parametrize("limit", [0, 1000])
@pytest.mark.parametrize(
    "wanted", [[], [None], [3], [None, 0, 1, 2, 40, 41, 43, 70, 99, 500]]
)
def test_pruning_keeps_all_rows_matching_batch_keys(spark, monkeypatch, wanted, limit):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", limit)
    table_keys = [None, *range(100)]
    table, batch = (
        spark.createDataFrame([(key,) for key in keys], "number int")
        for keys in (table_keys, wanted * 2)
    )
    expected = [key for key in wanted if key in table_keys]
    candidates = pruning.find_candidate_matches(batch, table, ["number"])
    assert values(candidates, "number") == (
        expected if limit or not wanted else table_keys
    )


@pytest.mark.parametrize(("limit", "most_others"), [(100, 0.02), (25, 0.3)])
def test_packed_hashes_have_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, limit, most_others
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", limit)
    table, batch = (
        spark.range(size).selectExpr("nullif(id, 0) AS key") for size in (10_000, 400)
    )
    splits = pruning.split_by_hashes(table, pruning.key_hashes(batch, ["key"]), ["key"])
    candidates, pruned = (values(split, "key") for split in splits)
    assert candidates[:400] == [None, *range(1, 400)]
    assert sorted(candidates[400:] + pruned) == list(range(400, 10_000))
    assert len(candidates) - 400 < most_others * 9_600
