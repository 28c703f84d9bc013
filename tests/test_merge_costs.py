"""Test that a merge avoids shuffling unchanged sales and shuffles new sales at most once."""

import pytest

from feedmill.operators import pruning
from feedmill.plans import merges, silver
from feedmill.sources.feeds import SALES
from tests.support import assert_same_rows, values
from tests.workload import generate_sales, measured

ROWS = 4000


def test_merge_and_report_shuffle_only_hashes_of_unchanged_sales(spark, lakehouse):
    silver.rebuild({SALES: generate_sales(spark, range(ROWS))}, lakehouse.silver)
    incoming_df = generate_sales(spark, range(ROWS - 10, ROWS + 5), sale_id="'A'")
    with measured(spark) as metrics:
        merge = merges.merge_sales(lakehouse.silver.table(SALES.name), incoming_df)
        action_counts = values(merge.labelled_rows().groupBy("merge_action").count())
    assert action_counts == [("inserted", 5), ("kept", ROWS - 10), ("replaced", 10)]
    assert metrics.shuffled_rows < 1.2 * ROWS


@pytest.mark.parametrize("limit", [0, 1000])
def test_merge_is_correct_regardless_of_broadcast_hash_limit(
    spark, lakehouse, monkeypatch, limit
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_HASHES", limit)
    # Hashing skips nulls, so these two sets of sales have colliding hashes despite different keys.
    null_customer_df = generate_sales(
        spark, range(5), product_id="concat('C', id)", customer_id="null"
    )
    null_product_df = generate_sales(spark, range(5), product_id="null")
    existing_df = (
        generate_sales(spark, range(20))
        .union(null_customer_df)
        .union(null_product_df.filter("sale_id = 'S0'"))
    )
    incoming_df = generate_sales(spark, range(15, 30), sale_id="'A'")
    incoming_df = incoming_df.union(generate_sales(spark, range(25, 35)))
    incoming_df = incoming_df.union(
        generate_sales(spark, range(5), product_id="null", sale_id="null")
    )
    silver.rebuild({SALES: existing_df}, lakehouse.silver)
    merge = merges.merge_sales(lakehouse.silver.table(SALES.name), incoming_df)
    expected = silver.sales(existing_df.union(incoming_df)).toArrow()
    assert_same_rows(merge.table.read(), expected)
    assert_same_rows(merge.labelled_rows().drop("merge_action"), expected)
