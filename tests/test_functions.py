"""Unit tests for the cleaning rules. All names, addresses and malformed values are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform, when

from feedmill.functions import text
from feedmill.functions.csv import field_value, header_names, split_fields
from feedmill.functions.dates import detect_date_pattern, parse_date
from feedmill.functions.numbers import (
    mean_to_cents,
    read_integer,
    read_price,
    rounded_ratio,
)
from feedmill.session import session_settings
from feedmill.sources.feeds import INVENTORY, SALES

MARCH_9 = date(2024, 3, 9)


def apply_to_texts(spark, func, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    return dict(df.select("text", func(col("text"))).collect())


def fields(line):
    return transform(split_fields(line), field_value)


CASES = {
    "integer": (
        read_integer,
        {"2": 2, "+2": 2, "002": 2, " -3\t": -3, "2147483647": 2**31 - 1}
        | dict.fromkeys(["2147483648", "2 pcs", "2.0", "1e1", "２", "", None]),
    ),
    "price": (
        read_price,
        {"4.5": Decimal("4.50"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")}
        | {" .5 ": Decimal("0.50"), "45e-1": Decimal("4.50"), "1e-99999999": Decimal(0)}
        | dict.fromkeys(
            ["$5", "4,45", "NaN", "Infinity", "1e30", "1e99999999", "4.5d", ".", None]
        ),
    ),
    "sale date": (
        lambda value: parse_date(value, SALES.date_patterns),
        dict.fromkeys(
            ["2024-03-09", "03/09/2024", "mar 09 2024", "2024/03/09"], MARCH_9
        )
        | dict.fromkeys(
            ["Mar 9 2024", "3/9/2024", "02/30/2024", "2023-02-29", "31/01/2024"]
        )
        | dict.fromkeys(
            [" 2024-03-09", "2024-03-09\n", "2024-03-09 00:00:00", "0000-00-00", None]
        ),
    ),
    "stock date format": (
        lambda value: detect_date_pattern(value, INVENTORY.date_patterns),
        {
            "Mar 9 2024": "MMM d yyyy",
            "Mar 09 2024": "MMM d yyyy",
            "03/09/2024": "MM/dd/yyyy",
        }
        | dict.fromkeys(["2024/03/09", "March 9 2024"]),
    ),
    "product code": (
        text.product_code,
        {" prd-1 ": "PRD-1", "prd-1\t": "PRD-1\t", None: None},
    ),
    "title case": (
        text.title_case,
        {
            "o'VEL-dor  jr": "O'vel-dor  Jr",
            "élan\xa0berg": "Élan\xa0berg",
            " PLUS": " Plus",
        },
    ),
    "default": (
        lambda value: text.trim_or_default(value, "Unknown"),
        {" Norvik ": "Norvik", "  ": "Unknown", "": "Unknown", None: "Unknown"},
    ),
    "email": (
        text.email_address,
        {" Ada@Shop.example ": "ada@shop.example", "a b@c.d": "a b@c.d"}
        | dict.fromkeys(
            ["ada@", "ada@shop", "@shop.example", "a@@b.c", "a@.b", "a.b@c", None]
        ),
    ),
    "phone": (
        text.local_phone,
        dict.fromkeys(["555-0101", "5550101", "tel: 555.01.01"], "555-0101")
        | dict.fromkeys(["(212) 555-0101", "555-010", "５５５-０１０１", "", None]),
    ),
    "vendor": (
        text.vendor_of,
        {"v03_sales_1.csv": "v03", "loose.csv": "loose.csv", "_a": ""},
    ),
    "fields": (
        fields,
        {
            "a,,b,": ["a", None, "b", None],
            '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
            ' a , "b"': [" a ", ' "b"'],
            'a,"open, to the end': ["a", "open, to the end"],
            "a;b": ["a;b"],
        },
    ),
    "header": (header_names, {'﻿"Product ID",,x': ["Product ID", None, "x"]}),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES)
def test_cleaning_rule(spark, rule, ansi):
    func, expected = CASES[rule]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_texts(spark, func, expected) == expected


def test_fields_round_trip_through_csv_writer(spark):
    rng, expected = random.Random(0), {}
    records = [
        ["".join(rng.choices('a", é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    for record in [*records, ['long, "quoted" ' * 20_000, "end"]]:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        expected[buffer.getvalue()] = [value or None for value in record]
    assert apply_to_texts(spark, fields, expected) == expected


def test_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randrange(-999, 999)) / 100, rng.randrange(9)) for _ in range(400)
    ]
    pairs += [
        (Decimal(1000), 200_001),
        (Decimal(1000), 200_000),
        (Decimal(10**25), 7 * 10**17),
    ]
    df = spark.createDataFrame(pairs, "amount decimal(38,2), lines bigint")
    quotient = rounded_ratio(col("amount"), col("lines"), 2)
    for amount, line_count, actual in df.select("*", quotient).collect():
        if line_count == 0:
            assert actual is None
            continue
        cents = int(abs(Fraction(amount)) * 100 / line_count + Fraction(1, 2))
        assert actual * 100 == (cents if amount > 0 else -cents)


def test_mean_just_under_half_a_cent_avoids_double_rounding(spark):
    amount = when(col("id") == 0, 1000).otherwise(0).cast("decimal(38,2)")
    assert spark.range(200_001).select(mean_to_cents(amount)).first()[0] == 0
