"""Test that the scans, shuffles and joins in physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from feedmill.crosscheck import statement
from feedmill.dataset import Dataset
from feedmill.operators.joins import look_up
from feedmill.plans import gold, silver
from feedmill.quality import queries as quality
from feedmill.quality import repairs
from feedmill.session import session_settings
from feedmill.sources import landing
from feedmill.sources.feeds import SALES
from tests.support import assert_same_rows, run_sql

# Simulate large inputs: disable auto-broadcast and lower partition size thresholds to kilobytes.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with session_settings(spark, LARGE_INPUT_CONF):
        yield get_plan


@pytest.fixture
def data(spark, generated_dir) -> Dataset:
    return Dataset(spark, generated_dir)


def test_sales_cleaning_runs_in_jvm_with_partial_aggregation_and_one_shuffle(
    plan_of, data
):
    plan = plan_of(data.sales())
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan
    assert not re.search("Window|Python|notes", plan)


def test_revenue_from_bronze_skips_sort_and_dedup_tiebreak_columns(plan_of, data):
    assert not re.search("Sort|store_id|_source_file", plan_of(data.daily_revenue()))


def test_gold_pushes_down_validity_filter_and_prunes_columns(plan_of, data, lakehouse):
    stored = silver.valid_sales(lakehouse.silver.store(SALES.name, data.sales()))
    plan = plan_of(gold.daily_revenue(stored))
    assert "EqualTo(is_valid_record,true)" in plan
    assert not re.search("product_id|customer_id", plan)


def test_no_gold_table_forces_a_broadcast(plan_of, data):
    totals = gold.product_totals(data.valid_sales())
    tables = [
        gold.product_performance(totals, data.inventory()),
        gold.inventory_health(totals, data.inventory()),
        gold.customer_summary(
            gold.customer_totals(data.valid_sales()), data.customers()
        ),
    ]
    assert not re.search("Broadcast|Cartesian", "".join(map(plan_of, tables)))


def test_lookup_uses_skew_join_for_hot_key(spark, plan_of):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 100_000, numPartitions=8).select(
        key.alias("key"), md5(F.hex("id"))
    )
    joined = look_up(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize(("limit", "broadcast"), [(1000, True), (1, False)])
def test_headers_are_broadcast_only_within_file_limit(
    plan_of, data, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_FILES", limit)
    df = data.landed(SALES).rows().drop("_ingested_at")
    assert ("Broadcast" in plan_of(df)) == broadcast
    expected = run_sql(data.path, statement("delivered_sales"))
    assert_same_rows(df, expected.drop_columns("_ingested_at"))


def test_gold_aggregates_share_one_silver_scan_and_one_shuffle(
    plan_of, data, lakehouse
):
    stored = silver.valid_sales(lakehouse.silver.store(SALES.name, data.sales()))
    plan = plan_of(gold.aggregate_all_grains(stored))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_repairs_are_applied_without_a_shuffle(plan_of, data):
    assert "Exchange" not in plan_of(repairs.apply_repairs(data.raw(SALES), SALES))


def test_reconciliation_of_extracts_deduplicates_only_once(
    spark, plan_of, generated_dir
):
    plan = plan_of(quality.layer_reconciliation(spark, generated_dir))
    assert "raw_sales" not in plan
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"sale_date"}


def test_repaired_sales_are_matched_against_stored_sales(spark, plan_of, generated_dir):
    plan = plan_of(quality.recoverable_revenue(spark, generated_dir))
    assert "raw_sales" not in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert "LeftSemi" in plan
