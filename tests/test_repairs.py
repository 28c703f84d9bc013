"""Test that repairs recover the original content of malformed values and lines."""

from datetime import date
from decimal import Decimal

from feedmill.crosscheck import statement
from feedmill.quality import queries as quality
from tests.support import (
    archive_rows,
    assert_same_rows,
    customer,
    report,
    run_sql,
    sale,
    values,
    write_dataset,
)

# Synthetic malformed values, mapped to their expected fault and repaired value.
MALFORMED_VALUES = {
    (sale, "quantity"): {
        "2 pcs": ("unit after number", "2"),
        "3.0": ("zero fraction", "3"),
        "1.5": ("unreadable", None),
        " ": ("blank", None),
    },
    (sale, "sale_date"): {
        " 2024-03-09": ("padded", "2024-03-09"),
        "2024-03-09T10:15:00Z": ("time of day", "2024-03-09"),
        "3/9/2024": ("other format", "2024-03-09"),
        "31/01/2024": ("day first", "2024-01-31"),
        "09.03.2024": ("day first", "2024-03-09"),
        "02/30/2024": ("unreadable", None),
    },
    (report, "unit_cost"): {
        "€4.5": ("currency sign", "4.50"),
        "4,45": ("decimal comma", "4.45"),
        "1,234.50": ("thousands separator", "1234.50"),
        "1,234": ("unreadable", None),
    },
    (customer, "phone"): {
        "+1 (212) 555-0101": ("area code", "555-0101"),
        "555-0101 x12": ("extension", "555-0101"),
        "555-010": ("unreadable", None),
    },
    (customer, "email"): {"Ada@@shop.example": ("doubled @", "ada@shop.example")},
}


def test_repairs_recover_intended_values(spark, tmp_path):
    tables = {sale: [sale()], report: [report(unit_cost=None)], customer: []}
    for (make_row, column), cases in MALFORMED_VALUES.items():
        tables[make_row] += [make_row(**{column: raw_value}) for raw_value in cases] * 2
    table_names = ("raw_sales", "raw_inventory", "raw_customers")
    data_dir = write_dataset(tmp_path, **dict(zip(table_names, tables.values())))
    expected = [
        (column, raw_value, 2, *repair)
        for (_, column), cases in MALFORMED_VALUES.items()
        for raw_value, repair in cases.items()
    ]
    repairs = quality.rejected_value_repairs(spark, data_dir).drop("table_name")
    assert values(repairs) == sorted(expected)


def test_repairs_cover_every_rejected_value(spark, data_dir):
    columns = ["table_name", "column_name", "raw_value", "row_count"]
    repairs = quality.rejected_value_repairs(spark, data_dir).select(columns)
    assert_same_rows(
        repairs, run_sql(data_dir, statement("rejected_values")).select(columns)
    )


def test_recoverable_revenue_counts_only_new_valid_sales(spark, tmp_path):
    rows = [
        sale(),
        sale(sale_id="copy of a counted sale", unit_price="$10.00"),
        sale(customer_id="C2", unit_price="4,50", quantity="2 pcs"),
        sale(customer_id="C2", unit_price="$4.5", quantity="2"),
        sale(customer_id="C3", quantity="3.0"),
        sale(customer_id="C4", unit_price="free"),
        sale(customer_id=None, unit_price="$7"),
        sale(sale_date="31/01/2024", quantity="-1"),
    ]
    result = quality.recoverable_revenue(
        spark, write_dataset(tmp_path, raw_sales=rows * 2)
    )
    assert values(result) == [
        (date(2024, 1, 1), 0, Decimal("0.00"), 1, Decimal("-10.00")),
        (date(2024, 3, 1), 2, Decimal("10.00"), 1, Decimal("39.00")),
    ]


# Synthetic malformed lines of a three-column CSV, mapped to their expected fault and repair.
MALFORMED_LINES = {
    "S1;PRD-1;": ("semicolons", "S1,PRD-1,"),
    'S1;4,45;"a;b"': ("semicolons", 'S1,"4,45","a;b"'),
    'S1,"Écuelle,2': ("unclosed quote", "S1,Écuelle,2"),
    'S1,"a,b",2S1,"a,b",2': ("written twice", 'S1,"a,b",2'),
    "S1,,,,": ("trailing commas", "S1,,"),
    "*** end of export ***": ("not a record", None),
    '"S1","PRD': ("unbalanced quotes", None),
    "S1": ("cut short", None),
    'S1,PRD-1,"a,",see slip': ("extra fields", None),
}


def test_malformed_lines_are_repaired_only_when_lossless(spark, tmp_path):
    lines = archive_rows("v01_a.csv", "a,b,c", "S0,sound,line", *MALFORMED_LINES)
    headerless = archive_rows("v01_b.csv", ",,", first_line_no=2)
    data_dir = write_dataset(tmp_path, landed_sales=lines, landed_customers=headerless)
    result = quality.corrupt_record_repairs(spark, data_dir)
    expected = [(line, *repair) for line, repair in MALFORMED_LINES.items()]
    assert values(result, "line_text", "fault", "repaired_line") == sorted(
        [*expected, (",,", "no header", None)]
    )


def test_every_quarantined_line_is_classified(spark, data_dir):
    columns = ["feed", "file_name", "line_no", "line_text"]
    result = quality.corrupt_record_repairs(spark, data_dir).dropna(subset="fault")
    quarantined = run_sql(data_dir, statement("corrupt_record_quarantine"))
    assert_same_rows(result.select(columns), quarantined.select(columns))
