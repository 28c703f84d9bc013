"""Model tests: holdout accuracy, brute-force comparisons on small inputs, and data leakage."""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from feedmill.models import categories, demand, queries, recommendations
from feedmill.plans import silver
from feedmill.sources.feeds import INVENTORY, SALES
from tests.support import (
    assert_same_rows,
    bronze_frame,
    expected_frame,
    report,
    sale,
    values,
    write_dataset,
)

QUARTER_START = date(2024, 4, 1)
PERIOD_END = date(2024, 6, 30)

EDGE_CASE_SALES = [
    sale(product_id=None),
    sale(customer_id=None),
    sale(customer_id=" "),
    sale(quantity=None),
    sale(quantity="-3"),
    sale(quantity="2147483647", customer_id="C-whale", sale_date="1999-01-01"),
    sale(unit_price="0"),
    sale(unit_price="-4"),
    sale(unit_price=None, product_id="never priced"),
    sale(unit_price=None, product_id=None, sale_date=None),
    sale(sale_date="9999-12-31"),
]


def generate_shop_sales(seed: int = 0) -> list[dict]:
    """Generate 18 months of synthetic sales in which half of the customers churn."""
    rng = random.Random(seed)
    rows = list(EDGE_CASE_SALES)
    for buyer in range(120):
        last_day = rng.randrange(60, 450) if buyer % 2 else 547
        for day in rng.sample(range(last_day), last_day // 15):
            product = (buyer % 6) * 5 + min(rng.randrange(5), rng.randrange(5))
            row = sale(
                customer_id=f"C{buyer}",
                product_id=f"P{product}",
                sale_date=str(date(2023, 1, 1) + timedelta(day)),
                unit_price=rng.choice(
                    [str(product + 1)] * 18 + [f"{product + 1}0", None]
                ),
            )
            rows.append(row)
    return rows


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("shop"), raw_sales=generate_shop_sales()
    )


@pytest.fixture(params=["generated_dir", "shop_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_purchases(data_dir: str) -> pd.DataFrame:
    sales = expected_frame(data_dir, "valid_sales")
    return sales[(sales.quantity > 0) & sales.product_id.notna()]


def test_demand_forecast_beats_naive_baseline(spark, data_dir):
    result = (
        queries.product_demand_forecast(spark, data_dir)
        .toPandas()
        .set_index("product_id")
    )
    purchases = load_purchases(data_dir)
    cutoff = date(2024, 6, 3)
    assert sorted(result.index) == sorted(
        set(purchases[purchases.sale_date < cutoff].product_id)
    )
    for column, start in {
        "actual_units": cutoff,
        "previous_units": cutoff - timedelta(28),
    }.items():
        period = purchases[purchases.sale_date.between(start, start + timedelta(27))]
        units = (
            period.groupby("product_id")
            .quantity.sum()
            .reindex(result.index, fill_value=0)
        )
        assert (result[column] == units).all()
    error = (result.forecast_units - result.actual_units).abs().sum()
    assert (
        np.isfinite(result.forecast_units).all() and (result.forecast_units >= 0).all()
    )
    assert error <= 0.95 * (result.previous_units - result.actual_units).abs().sum()
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.25
    )


def test_demand_forecast_is_robust_to_barcode_scanned_as_quantity(
    spark, shop_dir, tmp_path
):
    outlier = sale(product_id="P0", sale_date="2024-03-20", quantity="40170725")
    outlier_dir = write_dataset(tmp_path, raw_sales=[*generate_shop_sales(), outlier])
    baseline, with_outlier = (
        sum(values(queries.product_demand_forecast(spark, path), "forecast_units"))
        for path in (shop_dir, outlier_dir)
    )
    assert with_outlier == pytest.approx(baseline, rel=0.05)


@pytest.mark.parametrize("lines", [1, 28, 560])
def test_large_launch_is_forecast_in_full_without_affecting_other_products(
    spark, lines
):
    cutoff = date(2024, 6, 3)

    def make_sale(product, units, days_before, buyer=0):
        day = str(cutoff - timedelta(days_before))
        return sale(
            product_id=product,
            quantity=str(units),
            sale_date=day,
            customer_id=f"C{buyer}",
        )

    rows = [make_sale("STEADY", 10, days) for days in range(1, 20 * 28 + 1)]
    rows += [
        make_sale("LAUNCH", 5600 // lines, 1 + line % 28, line) for line in range(lines)
    ]
    sales = silver.valid_sales(silver.sales(bronze_frame(spark, SALES, rows)))
    forecasts = dict(
        values(demand.forecast_demand(sales, cutoff), "product_id", "forecast_units")
    )
    assert forecasts == pytest.approx({"LAUNCH": 5600, "STEADY": 280})


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, data_dir):
    result = (
        queries.customer_churn_scores(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    sales = expected_frame(data_dir, "valid_sales")
    last_purchase = (
        sales[sales.sale_date < QUARTER_START].groupby("customer_id").sale_date.max()
    )
    active_ids = set(
        sales[sales.sale_date.between(QUARTER_START, PERIOD_END)].customer_id
    )
    assert result.last_purchase.to_dict() == last_purchase.to_dict()
    assert set(result.index[~result.churned]) == active_ids & set(last_purchase.index)
    n_churned = result.churned.sum()
    n_retained = (~result.churned).sum()
    rank_sum = result.churn_probability.rank()[result.churned].sum()
    assert (rank_sum - n_churned * (n_churned + 1) / 2) / (
        n_churned * n_retained
    ) >= 0.75
    assert result.churn_probability.between(0, 1).all()
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.1
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir):
    result = queries.customer_segments(spark, data_dir).toPandas()
    features = ["recency_days", "purchase_days", "total_spend"]
    rfm = expected_frame(data_dir, "customer_rfm_scores").set_index("customer_id")[
        features
    ]
    assert result.set_index("customer_id")[features].to_dict() == rfm.to_dict()
    log_features = np.log1p(result[features].astype(float).clip(lower=0).to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.35 * (points**2).sum()
    )


def test_recommendations_exclude_purchases_and_meet_hit_rate_and_coverage(
    spark, data_dir
):
    result = (
        queries.product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("offer_rank")
    )
    purchases = load_purchases(data_dir)
    history = purchases[purchases.sale_date < QUARTER_START]
    holdout = purchases[purchases.sale_date.between(QUARTER_START, PERIOD_END)]
    owned, relevant = (
        df.groupby("customer_id").product_id.agg(set) for df in (history, holdout)
    )
    buyer_counts = history.groupby("product_id").customer_id.nunique()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    assert set(result.customer_id) == set(owned.index)
    hits = Counter()
    for buyer, offers in result.groupby("customer_id"):
        candidates = [product for product in popular if product not in owned[buyer]]
        assert list(offers.offer_rank) == list(range(1, 11))
        assert len(set(offers.product_id) & set(candidates)) == 10
        assert offers.score.is_monotonic_decreasing
        hits["model"] += bool(relevant.get(buyer, set()) & set(offers.product_id))
        hits["popular"] += bool(relevant.get(buyer, set()) & set(candidates[:10]))
    assert hits["model"] >= 0.85 * hits["popular"]
    assert result.product_id.nunique() >= 0.15 * len(popular)


def test_recommends_remaining_products_when_customer_owns_nearly_all(spark):
    rows = [sale(customer_id="walk-in", product_id=f"P{i}") for i in range(40)]
    rows += [sale(customer_id="C2", product_id=product) for product in ("X", "Y", "P1")]
    sales = silver.valid_sales(silver.sales(bronze_frame(spark, SALES, rows)))
    offers = recommendations.recommend(sales, QUARTER_START)
    assert values(offers.where("customer_id = 'walk-in'"), "product_id") == ["X", "Y"]
    assert values(offers.where("customer_id = 'C2'"), "offer_rank") == list(
        range(1, 11)
    )


def test_least_purchased_product_in_history_contributes_recommendations(spark):
    rows = [
        sale(customer_id=f"C{n}", product_id=name)
        for n in range(9)
        for name in ("INK", "PEN")
    ]
    rows += [sale(customer_id=f"D{n}", product_id=f"P{n % 200}") for n in range(2400)]
    rows += [
        sale(customer_id="me", product_id=f"P{n % 8}", quantity=str(n))
        for n in range(1, 40)
    ]
    rows += [sale(customer_id="me", product_id="PEN", sale_date="2023-01-01")]
    sales = silver.valid_sales(silver.sales(bronze_frame(spark, SALES, rows)))
    top_offers = recommendations.recommend(sales, QUARTER_START, offers=1)
    assert values(top_offers.where("customer_id = 'me'"), "product_id") == ["INK"]


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng = random.Random(0)
    products = [f"P{i}" for i in range(600)]
    histories = [rng.sample(products, 3) for _ in range(300)]
    histories += [["HUB", products[n % 140]] for n in range(430)]
    histories += [products[n % 300 :: 300] for n in range(600)]
    histories += [["HUB"], ["HUB", *products[:130]], ["HUB", *products[4:]]]
    rows = [
        sale(
            customer_id=f"C{n}",
            product_id=name,
            sale_date=str(date(2022, 1, 1) + timedelta(day)),
        )
        for n, history in enumerate(histories)
        for day, name in enumerate(history)
    ]
    buyers = Counter(name for history in histories for name in history)
    cooccurrences = Counter(
        pair for h in histories for pair in (*pairwise(h), *pairwise(h[::-1]))
    )
    damping = recommendations.AFFINITY_DAMPING
    expected = []
    for n, owned in enumerate(map(set, histories)):
        scores = {name: count / (len(rows) + damping) for name, count in buyers.items()}
        for (source, name), count in cooccurrences.items():
            if source in owned:
                affinity = (count - recommendations.CHANCE_COOCCURRENCES) / (
                    2 * buyers[source] + damping
                )
                scores[name] = max(scores[name], math.sqrt(1 / len(owned)) * affinity)
        top_k = sorted(scores.keys() - owned, key=lambda name: (-scores[name], name))[
            :10
        ]
        expected += [
            (f"C{n}", rank, name, scores[name]) for rank, name in enumerate(top_k, 1)
        ]
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 3)
    sales = silver.valid_sales(silver.sales(bronze_frame(spark, SALES, rows)))
    assert values(recommendations.recommend(sales, QUARTER_START)) == sorted(expected)


def test_recommendations_are_independent_of_page_size(spark, shop_dir, monkeypatch):
    expected = queries.product_recommendations(spark, shop_dir).toArrow()
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 3)
    assert_same_rows(queries.product_recommendations(spark, shop_dir), expected)


def test_price_estimates_are_close_to_held_out_prices(spark, data_dir):
    result = queries.missing_price_estimates(spark, data_dir).toPandas()
    sales = expected_frame(data_dir, "silver_sales")
    priced = sales.dropna(subset=["unit_price", "sale_date"])
    held_out = (priced.unit_price > 0) & priced.sale_date.between(
        date(2024, 6, 1), PERIOD_END
    )
    role_counts = {"missing": sales.unit_price.isna().sum(), "test": held_out.sum()}
    assert Counter(result.row_role) == role_counts
    assert (result.estimated_price > 0).all()
    test = result[result.row_role == "test"]
    assert (
        abs(test.estimated_price / test.unit_price.astype(float) - 1) <= 0.15
    ).mean() >= 0.8


@pytest.mark.parametrize(
    ("query", "cutoff", "columns"),
    [
        (
            queries.product_demand_forecast,
            "2024-06-03",
            ["product_id", "forecast_units"],
        ),
        (
            queries.customer_churn_scores,
            "2024-04-01",
            ["customer_id", "churn_probability"],
        ),
        (
            queries.product_recommendations,
            "2024-04-01",
            ["customer_id", "product_id", "score"],
        ),
    ],
)
def test_sales_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, shop_dir, tmp_path, query, cutoff, columns
):
    history = [
        row for row in generate_shop_sales() if (row["sale_date"] or "") < cutoff
    ]
    future_sales = [sale(product_id="P1", sale_date=cutoff, quantity="900")]
    changed_dir = write_dataset(tmp_path, raw_sales=history + future_sales)
    assert_same_rows(
        *(query(spark, path).select(columns) for path in (shop_dir, changed_dir))
    )


def test_prices_on_or_after_cutoff_do_not_leak_into_estimates(spark, tmp_path):
    holdout = [
        sale(sale_date="2024-06-01", unit_price="99", quantity=str(n)) for n in range(9)
    ]
    rows = [
        sale(unit_price="4"),
        sale(unit_price=None, sale_date="2024-06-02"),
        *holdout,
    ]
    result = queries.missing_price_estimates(
        spark, write_dataset(tmp_path, raw_sales=rows)
    )
    assert values(result, "estimated_price") == [4.0] * 10


def test_category_predictions_meet_holdout_accuracy_threshold(spark, generated_dir):
    result = queries.missing_category_fill(spark, generated_dir).toPandas()
    labelled = result[result.category.fillna("") != ""]
    assert set(result.predicted_category) <= set(labelled.category)
    assert (labelled.predicted_category == labelled.category).mean() >= 0.55


def test_category_predictions_match_leave_one_out_model(spark):
    rng = random.Random(0)
    keywords = {
        "Garden": ["rake", "pot"],
        "Kitchen": ["ladle", "pot"],
        "Toys": ["kite"],
    }
    products = {
        f"P{i}": (
            f"{rng.choice(['Oak', 'RED', 'é'])} {rng.choice(keywords[label])}",
            label,
        )
        for i, label in enumerate(rng.choices(list(keywords), k=40))
    }
    products |= {"only": ("harp", "Music"), "new": ("Kite", None), "blank": ("?!", "")}

    def tokenize(name):
        return set(re.findall(r"\w+", name.lower()))

    def predict(product):
        train = [
            value for other, value in products.items() if other != product and value[1]
        ]

        def score(category):
            docs = [tokenize(name) for name, label in train if label == category]
            prior = len(docs) / len(train)
            counts = (
                sum(word in doc for doc in docs)
                for word in tokenize(products[product][0])
            )
            word_scores = (
                math.log1p(count / (categories.SMOOTHING * prior)) for count in counts
            )
            return round(math.log(prior) + sum(word_scores), 9)

        return max(sorted({label for _, label in train}), key=score)

    rows = [
        report(product_id=key, product_name=n, category=c)
        for key, (n, c) in products.items()
    ]
    rows += [report(product_id=None), report(product_name=" ")]
    result = categories.predict_categories(
        silver.inventory(bronze_frame(spark, INVENTORY, rows))
    )
    expected = sorted((product, predict(product)) for product in products)
    assert values(result, "product_id", "predicted_category") == expected


def test_flags_exactly_the_anomalous_deliveries(spark, tmp_path):
    rng = random.Random(0)

    def make_file(name, lines=60, scale=1, **overrides):
        prices = (f"{scale * rng.lognormvariate(2, 0.5):.2f}" for _ in range(lines))
        rows = [
            sale(unit_price=price, _source_file=name) | overrides for price in prices
        ]
        return [
            row | ({"customer_id": None} if rng.random() < 0.04 else {}) for row in rows
        ]

    rows = [
        row
        for n in range(40)
        for row in make_file(f"v01_{n}.csv", rng.randrange(50, 70))
    ]
    rows += [
        row
        for n in range(9)
        for row in make_file(f"v02_{n}.csv", 9, sale_date="03/09/2024")
    ]
    rows += make_file("only.csv", 1, unit_price=None, sale_date=None)
    anomalies = {
        "missing_price": {"unit_price": "$4"},
        "missing_date": {"sale_date": "9.3.2024"},
        "dates as MM/dd/yyyy": {"sale_date": "03/09/2024"},
        "price_level": {"scale": 100},
        "size": {"lines": 600},
    }
    for signal, kwargs in anomalies.items():
        rows += make_file(f"v01_{signal}", **kwargs)
    scores = queries.delivery_anomaly_scores(
        spark, write_dataset(tmp_path, raw_sales=rows)
    )
    assert scores.count() == 55
    flagged = values(scores.where("is_anomalous"), "source_file", "main_signal")
    assert flagged == sorted((f"v01_{signal}", signal) for signal in anomalies)


@pytest.mark.parametrize(
    "query",
    [
        queries.product_demand_forecast,
        queries.customer_segments,
        queries.customer_churn_scores,
        queries.product_recommendations,
        queries.missing_category_fill,
        queries.missing_price_estimates,
        queries.delivery_anomaly_scores,
    ],
)
def test_handles_insufficient_training_data(spark, empty_dir, tmp_path, query):
    assert query(spark, empty_dir).count() == 0
    single_row_dir = write_dataset(
        tmp_path, raw_sales=[sale()], raw_inventory=[report()]
    )
    assert len(query(spark, single_row_dir).collect()) <= 1
