"""Validate sketches and samples against exact results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from feedmill.analytics import queries as analytics
from feedmill.analytics import sketches
from feedmill.crosscheck import statement
from feedmill.plans import silver
from feedmill.quality import audits
from feedmill.quality import queries as quality
from feedmill.quality.profiles import PREVIEWS
from feedmill.sources.feeds import SALES
from tests.support import (
    assert_same_rows,
    bronze_frame,
    expected_frame,
    run_sql,
    sale,
    values,
)


def valid_sales(data_dir: str) -> pd.DataFrame:
    sales = expected_frame(data_dir, "valid_sales")
    months = [day.replace(day=1) for day in sales.sale_date]
    return sales.assign(day=sales.sale_date, month=months)


def test_unique_buyers_are_close_to_exact_counts(spark, data_dir):
    sales = valid_sales(data_dir)
    grains = ("day", "month")
    sales_by_period = {
        (grain, start): rows for grain in grains for start, rows in sales.groupby(grain)
    }
    sales_by_period |= {("all", None): sales} if len(sales) else {}
    actual = values(analytics.approx_unique_buyers(spark, data_dir))
    assert len(actual) == len(sales_by_period)
    for grain, start, line_count, customer_count, product_count in actual:
        rows = sales_by_period[grain, start]
        assert line_count == len(rows)
        assert customer_count == pytest.approx(
            rows.customer_id.nunique(), rel=0.05, abs=2
        )
        assert product_count == pytest.approx(
            rows.product_id.nunique(), rel=0.05, abs=2
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    sales_by_month = dict(
        list(valid_sales(data_dir).dropna(subset="line_revenue").groupby("month"))
    )
    actual = values(analytics.approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == len(sales_by_month)
    for month, count, *estimates in actual:
        amounts = sorted(sales_by_month[month].line_revenue)
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def assert_best_sellers(actual: list[tuple], product_ids: list) -> None:
    counts = Counter(
        raw_id.strip(" ").upper() for raw_id in product_ids if raw_id is not None
    )
    total = counts.total()
    reported = {product for product, _, _ in actual}
    assert {
        product for product, count in counts.items() if count >= 0.005 * total
    } <= reported
    for product, estimate, row_count in actual:
        assert row_count == total
        assert counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_best_sellers_match_most_frequent_products(spark, data_dir):
    product_ids = run_sql(data_dir, "SELECT product_id FROM raw_sales")[
        "product_id"
    ].to_pylist()
    assert_best_sellers(
        values(analytics.approx_best_sellers(spark, data_dir)), product_ids
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_ids = [f"P{i}" for i in range(60_000)] + [" hot"] * 30_000 + [None] * 50
    product_ids += ["just in"] * 460 + ["just out"] * 350
    random.Random(0).shuffle(product_ids)
    raw_df = spark.createDataFrame(
        pd.DataFrame({"product_id": product_ids}), "product_id string"
    )
    assert_best_sellers(
        values(sketches.find_heavy_hitter_products(raw_df.repartition(2))), product_ids
    )


def test_audit_sample_draws_distinct_rows_from_each_stratum(spark, data_dir):
    rows = run_sql(data_dir, statement("silver_sales")).to_pylist()
    columns = ("sale_id", *silver.SALE_KEY)
    strata = {}
    for row in rows:
        stratum = (row["_source_file"].partition("_")[0], row["is_valid_record"])
        strata.setdefault(stratum, set()).add(tuple(row[name] for name in columns))
    actual = values(quality.sales_audit_sample(spark, data_dir))
    assert {row[:2] for row in actual} == set(strata)
    for stratum, population in strata.items():
        sample = [row[2:] for row in actual if row[:2] == stratum]
        sample_size = min(50, len(population))
        assert [row[:2] for row in sample] == [
            (n + 1, len(population)) for n in range(sample_size)
        ]
        assert len({row[2:] for row in sample} & population) == sample_size


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    start = datetime(2024, 1, 1)
    rows = [
        sale(quantity=str(n), _ingested_at=start + timedelta(hours=n))
        for n in range(2000)
    ]
    forward_df, reversed_df = (
        audits.audit_sample(
            silver.sales(bronze_frame(spark, SALES, input_rows)), per_stratum=400
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    assert (
        160
        <= sum(quantity < 1000 for quantity in values(forward_df, "quantity"))
        <= 240
    )


def test_preview_shows_raw_input_rows(spark, data_dir):
    preview = quality.bronze_feed_preview(spark, data_dir).toArrow().to_pylist()
    for feed, (limit, columns) in PREVIEWS.items():
        source_rows = run_sql(
            data_dir, f"SELECT {', '.join(columns)} FROM {feed.table}"
        ).to_pylist()
        preview_rows = [row for row in preview if row["feed"] == feed.name]
        assert sorted(row["row_no"] for row in preview_rows) == list(
            range(1, min(limit, len(source_rows)) + 1)
        )
        preview_counts = Counter(
            tuple(row[name] for name in columns) for row in preview_rows
        )
        assert preview_counts <= Counter(tuple(row.values()) for row in source_rows)
