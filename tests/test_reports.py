"""Test reports on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pytest import approx

from feedmill.analytics import queries as analytics
from feedmill.functions.text import title_case
from feedmill.plans import queries as plans
from feedmill.quality import queries as quality
from feedmill.sources.feeds import SALES
from tests.support import (
    LANDED_AT,
    archive_rows,
    customer,
    report,
    sale,
    values,
    write_dataset,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *args, **tables):
        return values(query(spark, write_dataset(tmp_path, **tables), *args))

    return run_query


def march(day: int) -> date:
    return date(2024, 3, day)


def sale_on(day: date, units: int = 1, price: int = 10, **overrides) -> dict:
    return sale(
        sale_date=str(day), quantity=str(units), unit_price=str(price), **overrides
    )


def stock_report_on(day: date, units: int, **overrides) -> dict:
    return report(last_updated=str(day), stock_qty=str(units), **overrides)


def test_header_drift(run):
    standard = ",".join(SALES.columns)
    drifted = (
        "Product_ID,sale_id,customer_id,sale_date,quantity,unit_price,store_id,remarks"
    )
    lines = archive_rows("v01_a.csv", standard, "S1,,,,,,,")
    lines += archive_rows(
        "v02_a.csv", drifted, "P,S,,,,,,gift", "P,S,,,,,,", "P,S,,,,,,lost,too"
    )
    lines += archive_rows("v02_b.csv", drifted, "P,S,,,,,,late")
    assert run(quality.header_drift, landed_sales=lines) == [
        ("sales", "v01", standard, "", "", False, 1, 1, LANDED_AT, LANDED_AT, 0),
        (
            "sales",
            "v02",
            drifted,
            "notes",
            "remarks",
            True,
            2,
            4,
            LANDED_AT,
            LANDED_AT,
            2,
        ),
    ]


def test_vendor_delivery_cadence(run):
    days_by_vendor = {"v01": [1, 2, 2, 3, 7], "v02": [1, 11, 21], "v03": [20]}
    rows = [
        sale(_source_file=f"{vendor}_x.csv", _ingested_at=datetime(2024, 3, day))
        for vendor, days in days_by_vendor.items()
        for day in days
    ]
    assert run(quality.vendor_delivery_cadence, raw_sales=rows) == [
        ("sales", "v01", 4, march(7), 1, 4, 14, True),
        ("sales", "v02", 3, march(21), 10, 10, 0, False),
        ("sales", "v03", 1, march(20), None, None, 1, None),
    ]


def test_sales_arrival_delays(run):
    duplicate = sale_on(march(9), _ingested_at=datetime(2024, 6, 1))
    rows = [
        sale_on(march(9)),
        duplicate,
        sale_on(march(9), 2),
        sale_on(march(1), 6),
        sale_on(march(30)),
    ]
    assert run(
        quality.sales_arrival_delays, raw_sales=[*rows, sale(customer_id=None)]
    ) == [
        (0, 1, 10, 0.25, 0.1),
        (1, 2, 30, 0.75, 0.4),
        (9, 1, 60, 1.0, 1.0),
    ]


def test_store_visit_metrics(run):
    rows = [
        sale_on(march(1)),
        sale_on(march(1), 2),
        sale_on(march(2)),
        sale_on(march(1), 6, customer_id="C2"),
    ]
    assert run(
        analytics.store_visit_metrics, raw_sales=[*rows, sale(store_id=None)]
    ) == [
        (None, 1, 1, 10, 10, 1, 0),
        ("ST1", 2, 3, 100, Decimal("33.33"), approx(4 / 3), 0.5),
    ]


def test_revenue_bridge(run):
    rows = [
        sale_on(JANUARY, 10, 10),
        sale_on(FEBRUARY, 12, 11),
        sale_on(FEBRUARY, -1, 11),
    ]
    rows += [
        sale_on(JANUARY, 1, 7, product_id="OLD"),
        sale_on(FEBRUARY, 1, 9, product_id="NEW"),
    ]
    reports = [report(product_id=product) for product in ("PRD-1", "OLD", "NEW")]
    assert run(
        analytics.revenue_bridge, FEBRUARY, raw_sales=rows, raw_inventory=reports
    ) == [
        (JANUARY, "Kitchen", 0, 0, 0, 107, 0, 107),
        (FEBRUARY, "Kitchen", 107, 20, 12, 2, -11, 130),
    ]


def test_product_returns(run):
    rows = [
        sale_on(march(1), 6),
        sale_on(march(4), -1),
        sale_on(march(5), 4),
        sale_on(march(11), -2),
    ]
    rows += [
        sale_on(march(2), -1, customer_id="C2"),
        sale_on(march(1), product_id="KEPT"),
    ]
    assert run(analytics.product_returns, raw_sales=rows) == [
        ("PRD-1", 10, 4, 40, 0.4, 1, 5)
    ]


def test_reorder_level_review(run):
    levels = {"LOW": "50", "FIT": "73", "HIGH": "147", "UNSET": None}
    reports = [
        report(product_id=name, reorder_level=level) for name, level in levels.items()
    ]
    rows = [sale_on(MARCH, 91, product_id=name) for name in levels]
    # One sale of 91 units in 91 days gives daily mean 1 and variance 90, scaled to 14 days.
    safety_stock = approx(1.6449 * (90 * 14) ** 0.5, rel=1e-4)
    assert run(
        analytics.reorder_level_review, MARCH, raw_sales=rows, raw_inventory=reports
    ) == [
        ("FIT", "Norvik", 73, 1, safety_stock, 73, "fitting"),
        ("HIGH", "Norvik", 147, 1, safety_stock, 73, "too high"),
        ("LOW", "Norvik", 50, 1, safety_stock, 73, "too low"),
        ("UNSET", "Norvik", None, 1, safety_stock, 73, "not set"),
    ]


def test_stock_count_reconciliation(run):
    reports = [
        stock_report_on(march(1), 50),
        stock_report_on(march(5), 40),
        stock_report_on(march(9), 60),
    ]
    rows = [
        sale_on(FEBRUARY, 9),
        sale_on(march(1), 3),
        sale_on(march(4), 4),
        sale_on(march(5), 5),
    ]
    assert run(
        analytics.stock_count_reconciliation, raw_sales=rows, raw_inventory=reports
    ) == [
        ("PRD-1", march(1), march(5), 50, 7, 40, 0, 3),
        ("PRD-1", march(5), march(9), 40, 5, 60, 25, 0),
    ]


def test_month_end_stock_value(run):
    reports = [stock_report_on(JANUARY, 99), stock_report_on(date(2024, 1, 20), 10)]
    reports += [
        stock_report_on(MARCH, 3, category="Garden"),
        stock_report_on(FEBRUARY, -5, product_id="P2"),
    ]
    assert run(analytics.month_end_stock_value, march(31), raw_inventory=reports) == [
        (JANUARY, "Kitchen", 1, 10, 40),
        (FEBRUARY, "Kitchen", 2, 10, 40),
        (MARCH, "Garden", 1, 3, 12),
        (MARCH, "Kitchen", 1, 0, 0),
    ]


def test_stockout_periods(run):
    stock_counts = [(1, 5), (3, 0), (4, 0), (8, 9), (20, 0)]
    reports = [stock_report_on(march(day), units) for day, units in stock_counts]
    rows = [
        sale_on(march(2), 7),
        sale_on(march(3), 2),
        sale_on(march(7), 1),
        sale_on(march(8), 4),
    ]
    assert run(analytics.stockout_spells, raw_sales=rows, raw_inventory=reports) == [
        ("PRD-1", march(3), march(8), 2, 5, 3),
        ("PRD-1", march(20), None, 1, None, 0),
    ]


TIER_RECORDS = [
    customer(loyalty_tier=tier, _ingested_at=datetime(2024, 3, day))
    for day, tier in [(2, "starter"), (4, "STARTER"), (10, "Plus"), (20, "Starter")]
]


def test_customer_tier_history(run):
    starts = [datetime(2024, 3, day) for day in (2, 10, 20)]
    assert run(plans.customer_tier_history, raw_customers=TIER_RECORDS) == [
        ("C1", 1, "Starter", starts[0], starts[1], False),
        ("C1", 2, "Plus", starts[1], starts[2], False),
        ("C1", 3, "Starter", starts[2], None, True),
    ]


def test_tier_revenue_at_sale_time(run):
    rows = [sale_on(march(day), units=day) for day in (1, 2, 10, 19, 25)]
    assert run(
        analytics.tier_revenue_at_sale_time, raw_sales=rows, raw_customers=TIER_RECORDS
    ) == [
        (MARCH, None, 1, 1, 10),
        (MARCH, "Plus", 1, 2, 290),
        (MARCH, "Starter", 1, 2, 270),
    ]


def test_customer_lifecycle(run):
    rows = [sale_on(JANUARY, 1), sale_on(FEBRUARY, 2)]
    rows += [sale_on(JANUARY, 3, customer_id="C2"), sale_on(MARCH, 4, customer_id="C2")]
    assert run(analytics.customer_lifecycle, march(31), raw_sales=rows) == [
        (JANUARY, "new", 2, 40),
        (FEBRUARY, "lapsed", 1, 30),
        (FEBRUARY, "retained", 1, 20),
        (MARCH, "lapsed", 1, 20),
        (MARCH, "won back", 1, 40),
    ]


def test_master_record_keeps_values_missing_from_later_record(run):
    missing_fields = {
        "full_name": "",
        "city": " ",
        "phone": "000-0000",
        "loyalty_tier": None,
    }
    records = [
        customer(),
        customer(_ingested_at=datetime(2024, 5, 1), **missing_fields),
        customer(
            customer_id="C2",
            _ingested_at=datetime(2023, 1, 1),
            signup_date="2022-02-02",
        ),
    ]
    rows = [sale_on(march(1)), sale_on(march(2), 2, customer_id="C2")]
    details = ("Ada Lind", "ada@shop.example", "555-0101", "Oslo", "Plus")
    assert run(
        analytics.customer_master_records, raw_sales=rows, raw_customers=records
    ) == [("C1", 2, *details, date(2022, 2, 2), 2, 30, march(2))]


def test_revenue_cube(run):
    rows = [
        sale_on(MARCH),
        sale_on(MARCH, 2, store_id="ST2"),
        sale_on(MARCH, 4, customer_id="C2"),
    ]
    by_store = {None: (70, 7, 3, 2), "ST1": (50, 5, 2, 2), "ST2": (20, 2, 1, 1)}
    assert run(analytics.revenue_cube, raw_sales=rows, raw_inventory=[report()]) == [
        (
            month,
            category,
            store,
            month is None,
            category is None,
            store is None,
            *metrics,
        )
        for month in (None, MARCH)
        for category in (None, "Kitchen")
        for store, metrics in by_store.items()
    ]


def test_quantiles_preserve_precision_of_large_amounts(run):
    rows = [sale(quantity="2000000001", unit_price="99999.99")]
    result = run(analytics.approx_order_value_quantiles, raw_sales=rows)
    assert result == [(MARCH, 1, *[Decimal("199999980099999.99")] * 3)]


def test_title_case_uses_unicode_titlecase_for_first_letter(spark):
    names = spark.createDataFrame(["ǆem", "ßa", "éLAN o'vel"], "string")
    assert values(names.select(title_case(col("value")).alias("name")), "name") == [
        "Ssa",
        "Élan O'vel",
        "ǅem",
    ]
