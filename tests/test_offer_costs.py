"""Test that the recommender scores few candidates per purchase, even without popular products."""

import random

from feedmill.models import recommendations
from feedmill.plans import silver
from feedmill.sources.feeds import SALES
from feedmill.storage.scratch import materialize
from tests.support import LANDED_AT, assert_same_rows, bronze_frame, sale


def test_candidate_count_is_bounded_without_best_sellers(spark, monkeypatch):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 41)]
    rows = [
        sale(customer_id=f"C{buyer}", product_id=f"P{buyer % 100}-{product}")
        for buyer in range(10_000)
        for product in set(rng.choices(range(40), weights, k=12))
    ]
    sales = materialize(
        silver.valid_sales(silver.sales(bronze_frame(spark, SALES, rows)))
    )
    candidate_counts = []
    original_best_unowned = recommendations._best_unowned

    def best_unowned_spy(candidates, history, offers):
        candidate_counts.extend(df.count() for df in candidates)
        return original_best_unowned(candidates, history, offers)

    with monkeypatch.context() as patch:
        patch.setattr(recommendations, "_best_unowned", best_unowned_spy)
        expected = recommendations.recommend(
            sales, LANDED_AT.date(), offers=1
        ).toArrow()
    assert sum(candidate_counts) < 6 * len(rows)

    for name in ("KNOWN_PLACES", "STEPS_PER_STRETCH", "PRODUCTS_PER_SHARD"):
        monkeypatch.setattr(recommendations, name, 3)
    monkeypatch.setattr(recommendations, "CLOSEST_PLACES", 40)
    assert_same_rows(
        recommendations.recommend(sales, LANDED_AT.date(), offers=1), expected
    )
