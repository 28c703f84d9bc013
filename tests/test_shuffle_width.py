"""Rows sorted per task stay bounded as input grows, even with few session shuffle partitions."""

import pytest

from feedmill.plans import queries as plans
from feedmill.plans import silver
from feedmill.quality import queries as quality
from feedmill.sources.feeds import INVENTORY, SALES
from tests.support import bronze_frame, report, values, write_dataset
from tests.workload import generate_sales, measured

NUM_ROWS = 4000
NARROW_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.feedmill.rowsPerShufflePartition": "500",
}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory) -> str:
    """Write synthetic sales of 10.00 each, plus 100 duplicates, and return the dataset path."""
    data_dir = write_dataset(tmp_path_factory.mktemp("extracts"))
    sales_df = generate_sales(spark, range(NUM_ROWS)).union(
        generate_sales(spark, range(100))
    )
    sales_df.write.mode("overwrite").parquet(f"{data_dir}/{SALES.table}.parquet")
    return data_dir


@pytest.fixture
def in_small_tasks(spark):
    """Provide a helper that runs a job under ``NARROW_SHUFFLE_CONF`` and collects given columns.

    The helper asserts that post-shuffle tasks stay small and the session config is unchanged.
    """

    def run_and_check(job, *columns: str) -> list:
        with measured(spark) as metrics:
            df = job()
            result = values(df, *columns)
        assert 0 < metrics.rows_held_after_a_shuffle < NUM_ROWS / 3
        assert df.sparkSession is spark
        assert {
            key: spark.conf.get(key) for key in NARROW_SHUFFLE_CONF
        } == NARROW_SHUFFLE_CONF
        return result

    # Set the config directly: ``session_settings`` would block the threads that build a layer.
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for key, value in NARROW_SHUFFLE_CONF.items():
        spark.conf.set(key, value)
    yield run_and_check
    for key in NARROW_SHUFFLE_CONF:
        spark.conf.unset(key)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_gold_build_bounds_rows_per_task(spark, extracts, in_small_tasks):
    table_stats = in_small_tasks(
        lambda: plans.gold_layer_build(spark, extracts),
        "table_name",
        "row_count",
        "revenue",
    )
    assert ("product_performance", NUM_ROWS, 10 * NUM_ROWS) in table_stats
    assert ("daily_revenue", 1, 10 * NUM_ROWS) in table_stats


def test_dashboard_product_join_bounds_rows_per_task(spark, extracts, in_small_tasks):
    category_totals = in_small_tasks(
        lambda: plans.gold_sql_dashboard(spark, extracts),
        "products_sold",
        "total_revenue",
    )
    assert category_totals == [(NUM_ROWS, 10 * NUM_ROWS)]


def test_silver_build_bounds_rows_per_task(spark, extracts, in_small_tasks):
    table_stats = in_small_tasks(
        lambda: plans.silver_layer_build(spark, extracts),
        "table_name",
        "rows_in",
        "rows_out",
    )
    assert ("sales", NUM_ROWS + 100, NUM_ROWS) in table_stats


def test_inventory_deduplication_bounds_rows_per_task(spark, lakehouse, in_small_tasks):
    products_df = spark.range(2 * NUM_ROWS).selectExpr(
        "concat('PRD-', id div 2) AS product_id"
    )
    attributes_df = bronze_frame(spark, INVENTORY, [report()]).drop("product_id")

    def build_inventory():
        silver.rebuild(
            {INVENTORY: products_df.crossJoin(attributes_df)}, lakehouse.silver
        )
        return lakehouse.silver.read(INVENTORY.name)

    assert in_small_tasks(build_inventory, "product_id") == sorted(
        f"PRD-{n}" for n in range(NUM_ROWS)
    )


@pytest.mark.parametrize(
    ("query", "revenue"),
    [
        (plans.silver_sales, "line_revenue"),
        (plans.silver_sales_merge, "line_revenue"),
        (plans.daily_revenue_restatement, "total_revenue"),
    ],
)
def test_sales_write_bounds_rows_per_task(
    spark, extracts, in_small_tasks, query, revenue
):
    assert sum(in_small_tasks(lambda: query(spark, extracts), revenue)) == 10 * NUM_ROWS


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (quality.vendor_quality_scorecard, "duplicate_rows", [100]),
        (quality.sales_audit_sample, "stratum_rows", [NUM_ROWS] * 50),
        (quality.sale_id_conflicts, "sale_id", []),
    ],
)
def test_sales_audit_bounds_rows_per_task(
    spark, extracts, in_small_tasks, query, column, expected
):
    assert in_small_tasks(lambda: query(spark, extracts), column) == expected
