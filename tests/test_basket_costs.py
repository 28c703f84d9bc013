"""Test that small baskets avoid the shuffle cost of splitting very large baskets across tasks."""

from feedmill.operators.itemsets import Baskets
from tests.support import values
from tests.workload import measured

NUM_ROWS = 20_000


def test_small_basket_sizes_are_not_replicated_per_item(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id < 10, id div 2, id) AS basket",
        "if(id < 10, id % 2, 2 + id % 50) AS item",
    )
    baskets = Baskets(df)
    with measured(spark) as metrics:
        assert values(baskets.frequent_pairs(5)) == [(0, 1, 5)]
    assert metrics.shuffled_rows < 1.2 * NUM_ROWS
