"""Test that incremental updates process only affected data and match a full rebuild."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from feedmill.analytics import queries as analytics
from feedmill.plans import (
    bronze,
    erasure,
    gold,
    merges,
    refresh,
    retraction,
    silver,
    update,
)
from feedmill.plans import queries as plans
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES
from feedmill.storage import files
from feedmill.storage.lakehouse import LAYERS, Lakehouse
from feedmill.storage.partitioning import DAYS_PER_PARTITION_SETTING
from feedmill.storage.scratch import scratch_scope
from feedmill.storage.table import Table
from tests.shop import FIRST_DELIVERY, SECOND_DELIVERY, write_delivery
from tests.support import (
    assert_same_layers,
    bronze_frame,
    customer,
    report,
    sale,
    values,
)


@pytest.fixture
def daily_partitions(spark):
    original_value = spark.conf.get(DAYS_PER_PARTITION_SETTING)
    spark.conf.unset(DAYS_PER_PARTITION_SETTING)
    yield
    spark.conf.set(DAYS_PER_PARTITION_SETTING, original_value)


@pytest.fixture
def days_read(monkeypatch) -> set[str]:
    """Record the dates of the Silver sales partitions scanned by any job."""
    scanned_dates, original_scan = set(), Table._scan

    def scan_spy(table, folders, state):
        folders = list(folders)
        if table.name == SALES.name:
            scanned_dates.update(partition_dates(folders))
        return original_scan(table, folders, state)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_dates


def partition_dates(folders) -> set[str]:
    return {folder.partition("=")[2] for folder in folders}


def versions(lakehouse: Lakehouse) -> dict:
    tables = [table for layer in LAYERS for table in lakehouse.layer(layer).tables()]
    return {table.path: table.current().number for table in tables}


def test_single_day_merge_reads_and_writes_only_affected_partition(
    spark, lakehouse, daily_partitions, days_read, capsys
):
    rows = [sale(sale_id="S5", sale_date=f"2024-03-{day:02}") for day in range(1, 11)]
    rows += [sale(sale_date=None), sale(sale_date="9999-01-01")]
    silver.rebuild({SALES: bronze_frame(spark, SALES, rows)}, lakehouse.silver)
    table = lakehouse.silver.table(SALES.name)
    initial_folders = set(table.current().folders)
    assert len(initial_folders) == 11

    merges.merge_sales(table, bronze_frame(spark, SALES, [sale(quantity="2")]))
    assert initial_folders < set(table.current().folders)
    merges.merge_sales(table, bronze_frame(spark, SALES, [sale(sale_id="S1")]))
    assert (
        days_read
        == partition_dates(initial_folders ^ set(table.current().folders))
        == {"2024-03-09"}
    )
    assert values(table.read().filter("sale_date = '2024-03-09'"), "sale_id") == [
        "S1",
        "S1",
    ]
    table.read().explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_update_scans_only_affected_partitions(
    spark, lakehouse, tmp_path, daily_partitions, days_read
):
    landing = write_delivery(tmp_path, "first", FIRST_DELIVERY)
    refresh.start(landing, lakehouse)
    versions_after_refresh = versions(lakehouse)
    days_read.clear()
    update.run(landing, lakehouse)
    assert (versions(lakehouse), days_read) == (versions_after_refresh, set())

    update.run(write_delivery(tmp_path, "second", SECOND_DELIVERY), lakehouse)
    assert days_read == {"2023-12-24", "2024-03-01"}
    rebuilt = Lakehouse.temporary(spark)
    refresh.start(landing, rebuilt)
    assert_same_layers(lakehouse, rebuilt)


def test_withdrawn_files_remain_in_bronze_but_are_excluded_from_rebuilds(
    spark, lakehouse, tmp_path
):
    landing = write_delivery(tmp_path / "all", "first", FIRST_DELIVERY)
    refresh.start(
        write_delivery(tmp_path / "all", "second", {SALES: SECOND_DELIVERY[SALES]}),
        lakehouse,
    )
    expected = Lakehouse.temporary(spark)
    refresh.start(write_delivery(tmp_path / "rest", "first", FIRST_DELIVERY), expected)

    withdrawn_files_df = spark.createDataFrame(["v01_second.csv"], "string")
    retraction.withdraw_files(lakehouse, withdrawn_files_df)
    assert_same_layers(lakehouse, expected, ["silver", "gold"])
    versions_after_withdrawal = versions(lakehouse)
    retraction.withdraw_files(lakehouse, withdrawn_files_df)
    assert versions(lakehouse) == versions_after_withdrawal
    refresh.start(landing, lakehouse)
    assert_same_layers(lakehouse, expected, ["silver", "gold"])
    assert lakehouse.bronze.read(SALES.table).count() == 10


@pytest.fixture
def old_customers(spark, tmp_path) -> Lakehouse:
    """Build a lakehouse with two customers ingested in 2020, of which only C1 is still active."""
    lakehouse = Lakehouse.at(spark, str(tmp_path), tmp_path.name)
    ingested_at = datetime(2020, 1, 1)
    inactive_customer = customer(
        customer_id="C2", full_name="Bo Berg", _ingested_at=ingested_at
    )
    customers = [customer(_ingested_at=ingested_at), inactive_customer]
    rows_by_feed = {SALES: [sale()], INVENTORY: [report()], CUSTOMERS: customers}
    for feed, rows in rows_by_feed.items():
        bronze.adopt_extract(bronze_frame(spark, feed, rows), feed, lakehouse.bronze)
    silver.rebuild(bronze.read_stored_feeds(lakehouse.bronze), lakehouse.silver)
    gold.update_layer(lakehouse.silver, lakehouse.gold)
    return lakehouse


def partitions_referencing(root: Path, name: str) -> set[str]:
    parquet_files = root.rglob("*.parquet")
    matching_files = (
        path for path in parquet_files if name in str(pq.read_table(path).to_pylist())
    )
    return {f"file:{path.parent}" for path in matching_files}


def test_erasure_removes_pii_from_all_files(old_customers, tmp_path):
    assert len(partitions_referencing(tmp_path, "Bo Berg")) == 3
    for _ in range(2):
        assert erasure.erase_inactive(old_customers, date(2023, 7, 1)) == []
    assert partitions_referencing(tmp_path, "Bo Berg") == set()
    assert values(erasure.erasure_ledger(old_customers).read()) == [("C2",)]
    columns = (
        "customer_name",
        "has_full_contact",
        "total_spend",
        "is_erased",
        "bronze_details",
    )
    assert values(erasure.audit_erasure(old_customers), "customer_id", *columns) == [
        ("C1", "Ada Lind", True, 10, False, 4),
        ("C2", None, False, None, True, 0),
    ]
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        old_customers.silver.table(CUSTOMERS.name).restore(0)


def test_erasure_reports_folders_remaining_from_earlier_runs(old_customers, tmp_path):
    files._own_names.clear()
    remaining_folders = erasure.erase_inactive(old_customers, date(2023, 7, 1))
    assert (
        set(remaining_folders) == partitions_referencing(tmp_path, "Bo Berg") != set()
    )


@pytest.mark.parametrize(
    ("query", "layer", "name"),
    [
        (analytics.revenue_cube, "gold", "revenue_cube"),
        (analytics.approx_unique_buyers, "gold", "daily_sketches"),
        (plans.customer_tier_history, "silver", "customer_tier_history"),
        (plans.customer_upsert, "silver", "current_customers"),
        (plans.bronze_unmatched_fields, "bronze", "unmatched_fields"),
    ],
)
def test_query_persists_table_to_target_lakehouse(
    spark, messy_dir, tmp_path, query, layer, name
):
    with scratch_scope():
        query(spark, messy_dir, into=Lakehouse.at(spark, str(tmp_path), tmp_path.name))
    assert Lakehouse.at(spark, str(tmp_path)).layer(layer).read(name).count() > 0
