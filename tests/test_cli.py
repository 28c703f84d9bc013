"""CLI tests using the sample shop dataset."""

from decimal import Decimal

import pytest

from feedmill.catalog import get_named_queries
from feedmill.cli import main
from feedmill.sources.feeds import INVENTORY, SALES
from tests.shop import FIRST_DELIVERY, SECOND_DELIVERY, write_delivery
from tests.support import bronze_frame, report, values, write_csv


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on the test lakehouse and returns its stdout."""

    def run_command(*args) -> str:
        main(
            [
                *map(str, args),
                "--root",
                str(tmp_path / "lake"),
                "--prefix",
                tmp_path.name,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_layer_builds_then_update_and_rollback(spark, run, tmp_path):
    landing = write_delivery(tmp_path / "landing", "first", FIRST_DELIVERY)
    assert "null_supplier" in run("bronze", "--landing", landing)
    assert "rows_flagged" in run("silver")
    assert "66.99" in run("gold")
    write_delivery(tmp_path / "landing", "second", SECOND_DELIVERY)
    assert "76.99" in run("update", "--landing", landing)
    run("rollback", "gold.executive_kpis", "--version", 0)
    assert "restore 0" in run("history", "gold.executive_kpis")
    assert "76.99" in run("show", "gold.executive_kpis", "--version", 1)
    spark.sql(f"DROP VIEW {tmp_path.name}_gold.executive_kpis")
    assert "66.99" in run(
        "sql", f"SELECT total_revenue FROM {tmp_path.name}_gold.executive_kpis"
    )


def test_reports_read_stored_layers_after_refresh(spark, run, tmp_path):
    landing = write_delivery(tmp_path / "landing", "first", FIRST_DELIVERY)
    output = tmp_path / "report"
    assert "66.99" in run("refresh", "--landing", landing)
    assert "executive_kpis" in run("resume")
    assert "S9,RAKE,C2" in run("quarantine", "--landing", landing)
    run("compact", "silver.sales")
    query_args = ["query", "customer_rfm_scores", "--data", str(tmp_path / "lake")]
    main([*query_args, "--as-of", "2024-03-01", "--output", str(output)])
    scores_df = spark.read.parquet(str(output))
    assert values(scores_df, "customer_id", "total_spend") == [("C1", Decimal("44.99"))]
    repairs_df = get_named_queries()["corrupt_record_repairs"](
        spark, str(tmp_path / "lake")
    )
    assert values(repairs_df, "line_no", "fault") == [(9, "cut short")]


def test_streams_process_available_data_and_stop(spark, run, tmp_path):
    run(
        "ingest",
        "sales",
        "--landing",
        write_delivery(tmp_path / "landing", "first", FIRST_DELIVERY),
    )
    assert "S9,RAKE,C2" in run("show", "bronze.raw_sales")
    inventory_df = bronze_frame(spark, INVENTORY, [report(stock_qty="0")])
    inventory_df.write.parquet(str(tmp_path / "source" / INVENTORY.table))
    run("stream", "gold.live_low_stock", "--source", tmp_path / "source")
    assert "OUT OF STOCK" in run("show", "gold.live_low_stock")


def test_stream_does_not_reprocess_compacted_bronze_rows(spark, run, tmp_path):
    for name, delivery in {"first": FIRST_DELIVERY, "second": SECOND_DELIVERY}.items():
        run(
            "ingest",
            "sales",
            "--landing",
            write_delivery(tmp_path / "landing", name, delivery),
        )
        run("compact", "bronze.raw_sales")
        run("stream", "gold.live_feed_quality")
    windows_df = spark.table(f"{tmp_path.name}_gold.live_feed_quality")
    line_count = len(FIRST_DELIVERY[SALES]) + len(SECOND_DELIVERY[SALES])
    assert sum(values(windows_df, "total_rows")) == 4 * line_count


def test_live_tables_stay_consistent_after_reloads_and_rollback(spark, run, tmp_path):
    def stream_and_get_totals():
        run("stream", "gold.live_feed_quality", "gold.live_daily_revenue")
        windows_df = spark.table(f"{tmp_path.name}_gold.live_feed_quality")
        daily_df = spark.table(f"{tmp_path.name}_gold.live_daily_revenue")
        return sum(values(windows_df, "total_rows")) // 4, sum(
            values(daily_df, "total_revenue")
        )

    landing = write_delivery(tmp_path / "landing", "first", FIRST_DELIVERY)
    for _ in range(2):
        run("bronze", "--landing", landing)
    assert stream_and_get_totals() == (8, Decimal("66.99"))
    write_delivery(
        tmp_path / "landing", "first", {SALES: ["S1,POT,C1,2024-03-01,1,1.00,ST1,"]}
    )
    run("bronze", "--landing", landing)
    assert stream_and_get_totals() == (1, 1)
    run("rollback", "bronze.raw_sales", "--version", 0)
    assert stream_and_get_totals() == (8, Decimal("66.99"))


def test_update_reads_flat_files_and_detects_replacements(run, tmp_path):
    landing = tmp_path / "landing"
    with pytest.raises(FileNotFoundError, match="any feed"):
        run("update", "--landing", landing)
    for feed, lines in FIRST_DELIVERY.items():
        write_csv(landing / feed.flat_file, feed, *lines)
    assert "66.99" in run("update", "--landing", landing)
    write_csv(landing / SALES.flat_file, SALES, *SECOND_DELIVERY[SALES])
    assert "30.00" in run("update", "--landing", landing, "--strict")
    history = run("history", "bronze.raw_sales")
    run("ingest", "sales", "--landing", landing)
    assert run("history", "bronze.raw_sales") == history


def test_withdraw_and_erase(run, tmp_path):
    write_delivery(tmp_path / "landing", "first", FIRST_DELIVERY)
    run(
        "refresh",
        "--landing",
        write_delivery(tmp_path / "landing", "second", SECOND_DELIVERY),
    )
    assert "66.99" in run("withdraw", "v01_second.csv")
    assert "Ada Lind" in run("show", "gold.customer_summary")
    run("erase", "--inactive-since", "2999-01-01")
    assert "Ada Lind" not in run("show", "gold.customer_summary")


def test_every_query_is_listed_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
