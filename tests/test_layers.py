"""Validate a full refresh of the sample shop dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from feedmill.dataset import open_dataset
from feedmill.plans import bronze, dashboard, queries, refresh
from feedmill.quality import audits
from feedmill.storage.lakehouse import Lakehouse
from tests.shop import FIRST_DELIVERY, write_delivery
from tests.support import values

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("lakehouse"))


@pytest.fixture(scope="module")
def shop(spark, root, tmp_path_factory) -> Lakehouse:
    lakehouse = Lakehouse.at(spark, root, "shop")
    refresh.start(
        write_delivery(tmp_path_factory.mktemp("landing"), "first", FIRST_DELIVERY),
        lakehouse,
    )
    return lakehouse


def test_bronze_retains_all_rows_and_counts_nulls(shop):
    corrupt_df = shop.bronze.read("raw_sales").dropna(subset="_corrupt_record")
    assert values(corrupt_df, "sale_id", "_corrupt_record") == [("S9", "S9,RAKE,C2")]
    assert values(bronze.profile_load(shop.bronze)) == [
        ("customers", "null_email", 0),
        ("customers", "null_phone", 1),
        ("customers", "total_rows", 3),
        ("inventory", "null_supplier", 1),
        ("inventory", "total_rows", 5),
        ("sales", "null_customer_id", 1),
        ("sales", "null_unit_price", 1),
        ("sales", "total_rows", 8),
    ]


def test_schema_report_lists_stored_columns(shop):
    report_df = bronze.schema_report(shop.bronze)
    assert report_df.count() == 32
    assert values(report_df.filter("table_name = 'raw_sales'").drop("table_name")) == [
        (1, "sale_id", "string", 8, 8),
        (2, "product_id", "string", 8, 8),
        (3, "customer_id", "string", 8, 7),
        (4, "sale_date", "string", 8, 7),
        (5, "quantity", "string", 8, 7),
        (6, "unit_price", "string", 8, 7),
        (7, "store_id", "string", 8, 6),
        (8, "notes", "string", 8, 4),
        (9, "_corrupt_record", "string", 8, 1),
        (10, "_ingested_at", "timestamp_ntz", 8, 8),
        (11, "_source_file", "string", 8, 8),
    ]


def test_silver_sales_are_flagged_and_deduplicated(shop):
    flags = ("has_null_customer", "has_null_price", "is_valid_record")
    assert values(
        shop.silver.read("sales"), "sale_id", "product_id", *flags, "line_revenue"
    ) == [
        ("S2", "LADLE", False, False, True, 20),
        ("S4", "RAKE", False, False, True, Decimal("24.99")),
        ("S5", "LADLE", False, False, True, 27),
        ("S6", "RAKE", True, False, False, None),
        ("S7", "TWINE", False, True, False, None),
        ("S8", "GHOST", False, False, True, -5),
        ("S9", "RAKE", False, True, False, None),
    ]


def test_silver_customers_are_standardised(shop):
    columns = (
        "customer_name",
        "email",
        "phone",
        "signup_date",
        "loyalty_tier",
        "has_full_contact",
    )
    assert values(shop.silver.read("customers"), *columns) == [
        ("Ada Lind", "ada@shop.example", "555-0101", date(2023, 1, 5), "Plus", True),
        ("Bo Berg", None, "555-0102", date(2023, 2, 1), "Starter", False),
        ("Cy Dahl", "cy@shop.example", None, None, "Plus", False),
    ]


def test_daily_revenue(spark, shop):
    assert values(spark.table("shop_gold.daily_revenue")) == [
        (MARCH_1, Decimal("44.99"), 2, 3, Decimal("22.50")),
        (MARCH_2, 22, 2, 2, 11),
    ]


def test_product_performance(shop):
    assert values(shop.gold.read("product_performance")) == [
        ("GHOST", None, None, -1, -5, 5, None, None),
        ("LADLE", "Oak Ladle", "Kitchen Ware", 5, 47, Decimal("9.50"), 4, 57.9),
        ("RAKE", "Rake", "Garden", 1, Decimal("24.99"), Decimal("24.99"), 30, -20.0),
    ]


def test_inventory_health(shop):
    assert values(
        shop.gold.read("inventory_health").drop("product_name", "category")
    ) == [
        ("LADLE", "Norvik", 15, 10, 5, 0.33, "WATCH", False),
        ("POT", "Lund", 16, 10, 0, 0.0, "OK", False),
        ("RAKE", "Unknown", 0, 5, 1, 1.0, "OUT OF STOCK", True),
        ("TWINE", "Lund", 5, 5, 0, 0.0, "REORDER NOW", True),
    ]


def test_customer_summary(shop):
    columns = (
        "customer_id",
        "total_orders",
        "total_spend",
        "avg_order_value",
        "last_purchase",
    )
    assert values(shop.gold.read("customer_summary"), *columns) == [
        ("C1", 2, Decimal("44.99"), Decimal("22.50"), MARCH_1),
        ("C2", 1, 27, 27, MARCH_2),
        ("C3", None, None, None, None),
    ]


def test_executive_summary(shop):
    kpis = (Decimal("66.99"), 4, Decimal("16.75"), 5, 3, 3, MARCH_1, MARCH_2)
    assert values(refresh.summary(shop)) == [(*kpis, 16, 14, 13)]


def test_dashboard_reads_gold_by_name(shop):
    rake_revenue = Decimal("24.99")
    assert values(dashboard.revenue_at_risk(shop.gold)) == [
        (None, 1, 0, 0, -5, 0, pytest.approx(-5 / 66.99)),
        ("Garden", 1, 3, 2, rake_revenue, rake_revenue, pytest.approx(24.99 / 66.99)),
        ("Kitchen Ware", 1, 1, 0, 47, 0, pytest.approx(47 / 66.99)),
    ]


def test_reconciliation_fails_when_layers_are_inconsistent(spark, shop, root):
    dataset = open_dataset(spark, root)
    distinct_df, sales_df, daily_df = dataset.sales_layers()
    assert audits.reconcile(distinct_df, sales_df, daily_df).count() == 3
    mismatched_daily_df = daily_df.withColumn(
        "total_revenue", col("total_revenue") + Decimal("0.01")
    )
    for tables in [
        (sales_df, mismatched_daily_df),
        (sales_df.filter("sale_id != 'S6'"), daily_df),
    ]:
        with pytest.raises(PySparkException, match="do not balance"):
            audits.reconcile(distinct_df, *tables).count()


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.gold_daily_revenue, "sale_date", False),
        (queries.gold_product_performance, "total_revenue", True),
        (queries.gold_inventory_health, "inventory_turnover_ratio", True),
        (queries.gold_customer_summary, "total_spend", True),
    ],
)
def test_gold_rows_are_sorted_with_nulls_last(
    spark, messy_dir, query, column, descending
):
    actual = query(spark, messy_dir).toArrow()[column].to_pylist()
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    assert actual[: len(sorted_non_null)] == sorted_non_null
