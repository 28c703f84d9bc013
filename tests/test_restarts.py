"""Jobs that crash mid-run and are restarted neither lose nor duplicate rows."""

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from feedmill.dataset import Dataset
from feedmill.plans import bronze, gold, merges, refresh, silver, update
from feedmill.quality import audits
from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES
from feedmill.storage.lakehouse import Lakehouse
from feedmill.storage.table import Table
from feedmill.streaming import ingest, monitors, sales
from feedmill.streaming.runtime import StreamOptions, stream_from_folder
from tests.shop import FIRST_DELIVERY, SECOND_DELIVERY, write_delivery
from tests.support import (
    assert_same_layers,
    assert_same_rows,
    bronze_frame,
    customer,
    report,
    sale,
    values,
)


class SimulatedCrash(Exception):
    pass


@contextmanager
def power_cut(table_name: str, published: bool = False):
    """Inject a crash once a table's files are written, and expect the block to fail.

    The crash happens after the commit if ``published`` is true, and before it otherwise.
    """
    original_commit = Table._commit

    def failing_commit(table, state, operation, tags):
        if table.name != table_name or not (tags or state.number):
            return original_commit(table, state, operation, tags)
        if published:
            original_commit(table, state, operation, tags)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", failing_commit)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="PowerCut|^$"
        ):
            yield


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> Lakehouse:
    """Return a baseline lakehouse with both deliveries loaded by a single full refresh."""
    lakehouse = Lakehouse.temporary(spark)
    landing_dir = tmp_path_factory.mktemp("landing")
    write_delivery(landing_dir, "first", FIRST_DELIVERY)
    refresh.start(write_delivery(landing_dir, "second", SECOND_DELIVERY), lakehouse)
    return lakehouse


def test_resumed_refresh_ignores_stale_and_uncommitted_rows(
    lakehouse, tmp_path, undisturbed
):
    refresh.start(write_delivery(tmp_path, "first", FIRST_DELIVERY), lakehouse)
    with power_cut("inventory"):
        refresh.start(write_delivery(tmp_path, "second", SECOND_DELIVERY), lakehouse)
    with pytest.raises(RuntimeError, match="unfinished"):
        update.run(str(tmp_path), lakehouse)
    committed_version = lakehouse.silver.table("sales").current()
    refresh.resume(lakehouse)
    assert lakehouse.silver.table("sales").current() == committed_version
    assert lakehouse.silver.table("inventory").tags()["run_no"] == 2
    assert not refresh.is_unfinished(lakehouse)
    assert_same_layers(lakehouse, undisturbed)


def test_update_after_refresh_recovers_from_two_crashes(
    lakehouse, tmp_path, undisturbed
):
    refresh.start(write_delivery(tmp_path, "first", FIRST_DELIVERY), lakehouse)
    landing_dir = write_delivery(tmp_path, "second", SECOND_DELIVERY)
    with power_cut("raw_sales", published=True):
        update.run(landing_dir, lakehouse)
    with power_cut("sales"):
        update.run(landing_dir, lakehouse)
    update.run(landing_dir, lakehouse)
    assert_same_layers(lakehouse, undisturbed)
    assert lakehouse.silver.table("sales").current().operation == "replace"
    assert values(ingest.loaded_files(SALES, lakehouse.bronze)) == [
        ("v01_first.csv", 0, 8, 1),
        ("v01_second.csv", 1, 2, 0),
    ]


def test_incremental_updates_match_full_refresh(lakehouse, tmp_path, undisturbed):
    update.run(
        write_delivery(tmp_path, "first", {SALES: FIRST_DELIVERY[SALES]}), lakehouse
    )
    write_delivery(
        tmp_path,
        "first",
        {f: lines for f, lines in FIRST_DELIVERY.items() if f is not SALES},
    )
    update.run(write_delivery(tmp_path, "second", SECOND_DELIVERY), lakehouse)
    assert_same_layers(lakehouse, undisturbed)


def test_strict_load_rejects_schema_mismatch_once_and_loads_valid_files(
    lakehouse, tmp_path
):
    landing_dir = write_delivery(tmp_path, "first", FIRST_DELIVERY)
    (tmp_path / "sales" / "v02_misfit.csv").write_text("sale_id,colour\nS1,red\n")
    with power_cut("raw_sales"):
        ingest.load_new_files(landing_dir, SALES, lakehouse.bronze, strict=True)
    ingest.load_new_files(landing_dir, SALES, lakehouse.bronze, strict=True)
    rejected_df = bronze.rejection_log(SALES, lakehouse.bronze).read()
    assert values(rejected_df, "file_name", "unexpected_fields") == [
        ("v02_misfit.csv", 1)
    ]
    assert values(ingest.loaded_files(SALES, lakehouse.bronze)) == [
        ("v01_first.csv", 2, 8, 1)
    ]
    assert lakehouse.bronze.read(SALES.table).count() == 8


def test_files_from_unfinished_full_load_are_not_treated_as_loaded(lakehouse, tmp_path):
    landing_dir = write_delivery(tmp_path, "first", FIRST_DELIVERY)
    with power_cut("raw_sales"):
        bronze.load_feed(landing_dir, SALES, lakehouse.bronze)
    with pytest.raises(RuntimeError, match="unfinished"):
        ingest.load_new_files(landing_dir, SALES, lakehouse.bronze)
    bronze.load_feed(landing_dir, SALES, lakehouse.bronze)
    ingest.load_new_files(landing_dir, SALES, lakehouse.bronze)
    assert lakehouse.bronze.read(SALES.table).count() == len(FIRST_DELIVERY[SALES])


@pytest.mark.parametrize(
    ("feed", "target", "merge"),
    [
        (SALES, Dataset.sales, merges.merge_sales),
        (INVENTORY, Dataset.inventory, merges.upsert_inventory),
        (CUSTOMERS, Dataset.current_customers, merges.upsert_customers),
    ],
)
def test_merge_persists_reported_rows_and_is_idempotent(
    spark, lakehouse, messy_dir, feed, target, merge
):
    dataset = Dataset(spark, messy_dir)
    table = lakehouse.silver.table(feed.name)
    table.overwrite(target(dataset))
    incoming_df = dataset.landed(feed).rows()
    reported_rows = (
        merge(table, incoming_df).labelled_rows().drop("merge_action").toArrow()
    )
    assert_same_rows(table.read(), reported_rows)
    merge(table, incoming_df)
    assert_same_rows(table.read(), reported_rows)


def test_restatement_recovers_from_crash_between_silver_and_gold(spark, lakehouse):
    sales_table = lakehouse.silver.table("sales")
    revenue_table = lakehouse.gold.table("daily_revenue")
    existing_rows = [sale(sale_id="S5"), sale(sale_date="2024-03-10")]
    sales_table.overwrite(silver.sales(bronze_frame(spark, SALES, existing_rows)))
    revenue_table.overwrite(gold.daily_revenue(silver.valid_sales(sales_table.read())))
    incoming_rows = [sale(sale_id="S2"), sale(quantity="2"), sale(sale_date="soon")]
    incoming_df = bronze_frame(spark, SALES, incoming_rows)
    with power_cut("daily_revenue"):
        merges.restate_daily_revenue(sales_table, revenue_table, incoming_df)
    assert values(revenue_table.read(), "total_revenue") == [10, 10]
    restated_df = merges.restate_daily_revenue(sales_table, revenue_table, incoming_df)
    assert values(restated_df, "total_revenue", "day_status") == [
        (10, "unchanged"),
        (30, "restated"),
    ]
    assert values(sales_table.read(), "sale_id") == ["S1", "S1", "S1", "S2"]


def test_inventory_upsert_is_idempotent(spark, lakehouse):
    table = lakehouse.silver.table("inventory")
    table.overwrite(silver.inventory(bronze_frame(spark, INVENTORY, [report()])))
    reports = [
        report(stock_qty="7", last_updated="Mar 10 2024"),
        report(product_id=None),
    ]
    for expected_actions in (["inserted", "updated"], ["stale", "stale"]):
        merge_result = merges.upsert_inventory(
            table, bronze_frame(spark, INVENTORY, reports)
        )
        assert values(merge_result.labelled_rows(), "merge_action") == expected_actions
        assert values(table.read(), "product_id", "stock_qty") == [
            (None, 50),
            ("PRD-1", 7),
        ]


@pytest.fixture
def deliver_rows(spark, tmp_path):
    """Provide a helper that appends rows to a feed's input directory and returns its stream."""

    def append_and_stream(feed, *rows):
        input_dir = str(tmp_path / feed.table)
        bronze_frame(spark, feed, list(rows)).write.mode("append").parquet(input_dir)
        return stream_from_folder(spark, input_dir, feed, StreamOptions())

    return append_and_stream


@pytest.fixture
def feed_stream(lakehouse, deliver_rows):
    """Provide a helper that appends rows and runs a streaming job over all available input."""

    def run_stream(job, feed, table, *rows):
        job(deliver_rows(feed, *rows), lakehouse.silver, table).awaitTermination()

    return run_stream


@pytest.mark.parametrize("published", [False, True])
def test_stream_writes_interrupted_batch_exactly_once(
    lakehouse, deliver_rows, published
):
    def run_stream(*rows):
        sales.keep_sales(
            deliver_rows(SALES, *rows), lakehouse.silver
        ).awaitTermination()

    run_stream()
    with power_cut(sales.LIVE_SALES, published):
        run_stream(sale(), sale(sale_id="S2"), sale(quantity=None))
    run_stream(sale(sale_date="03/09/2024"), sale(quantity="3"))
    assert values(lakehouse.silver.read(sales.LIVE_SALES), "quantity") == [None, 1, 3]


@pytest.mark.parametrize("step", [sales.LIVE_SALES, sales.LIVE_TOTALS, "products"])
def test_product_stream_recovers_from_crash_after_any_commit(
    spark, lakehouse, feed_stream, step
):
    inventory_table = lakehouse.silver.table("inventory")
    table = lakehouse.gold.table("products")
    inventory_table.overwrite(
        silver.inventory(bronze_frame(spark, INVENTORY, [report()]))
    )
    job = partial(sales.keep_product_performance, inventory=inventory_table)
    feed_stream(job, SALES, table, sale(sale_id="S5"))
    with power_cut(step, published=True):
        feed_stream(job, SALES, table, sale(), sale(quantity="2", unit_price="6"))
    feed_stream(job, SALES, table)
    assert values(table.read()) == [("PRD-1", "Oak Ladle", "Kitchen", 3, 22, 8, 4, 50)]


def test_quality_windows_count_interrupted_batch_exactly_once(lakehouse, deliver_rows):
    table = lakehouse.gold.table("quality")

    def run_stream(*rows):
        monitors.keep_feed_quality(deliver_rows(SALES, *rows), table).awaitTermination()

    run_stream(sale())
    with power_cut("quality", published=True):
        run_stream(sale(unit_price=None))
    run_stream()
    assert (
        values(table.read(), "total_rows", "missing_price", "invalid_share")
        == [(2, 1, 0.5)] * 4
    )


def test_customer_summary_joins_late_customer_using_latest_record(
    lakehouse, deliver_rows
):
    table = lakehouse.gold.table("spend")
    sale_date = date(2024, 3, 9)

    def run_stream(sale_rows, customer_rows):
        sources = deliver_rows(SALES, *sale_rows), deliver_rows(
            CUSTOMERS, *customer_rows
        )
        sales.keep_customer_summary(
            *sources, lakehouse.silver, table
        ).awaitTermination()
        return values(table.read())

    no_sales_row = ("C2", "Ada Lind", "Plus", None, None, None, None, None)
    assert run_stream(
        [sale(), sale(customer_id="C9")], [customer(customer_id="C2")]
    ) == [no_sales_row]
    stale_record = customer(loyalty_tier="Starter", _ingested_at=datetime(2020, 1, 1))
    late_sale = sale(sale_date="2023-01-01", unit_price="5.01")
    assert run_stream([sale(sale_id="S7"), late_sale], [customer(), stale_record]) == [
        (
            "C1",
            "Ada Lind",
            "Plus",
            2,
            Decimal("15.01"),
            Decimal("7.51"),
            date(2023, 1, 1),
            sale_date,
        ),
        no_sales_row,
    ]


def test_late_duplicate_with_null_id_decrements_transaction_count(
    lakehouse, feed_stream
):
    job = sales.keep_daily_revenue
    table = lakehouse.gold.table("daily_revenue")
    feed_stream(job, SALES, table, sale(), sale(sale_date="2034-01-01"))
    late_duplicate = sale(sale_id=None, _ingested_at=datetime(2026, 1, 1))
    feed_stream(
        job, SALES, table, late_duplicate, late_duplicate, sale(unit_price="0.01")
    )
    assert values(table.read()) == [
        (date(2024, 3, 9), Decimal("10.01"), 1, 2, Decimal("5.01")),
        (date(2034, 1, 1), 10, 1, 1, 10),
    ]


def test_low_stock_removes_restocked_product_and_ignores_stale_report(
    lakehouse, feed_stream
):
    job = monitors.keep_low_stock
    table = lakehouse.gold.table("low_stock")
    feed_stream(job, INVENTORY, table, report(stock_qty="0"))
    assert values(table.read(), "reorder_urgency") == ["OUT OF STOCK"]
    feed_stream(job, INVENTORY, table, report(last_updated="2024-03-11"))
    feed_stream(job, INVENTORY, table, report(stock_qty="1", last_updated="2024-03-10"))
    assert values(table.read()) == []


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    sales_df = bronze_frame(
        spark, SALES, [sale(quantity=str(i % 7)) for i in range(40)]
    )
    flaky_df = sales_df.repartition(3).mapInArrow(fail_first_attempt, sales_df.schema)
    assert_same_rows(audits.exclusion_audit(flaky_df), audits.exclusion_audit(sales_df))
