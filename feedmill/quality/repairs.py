"""Suggested repairs for values rejected during cleaning.

Silver validation stays strict so that guessed values never affect business metrics. The suggestions
show which issues are worth raising with a vendor and provide a corrected value to send them.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from feedmill.functions import text
from feedmill.functions.dates import truncate_to_month, parse_date
from feedmill.functions.numbers import null_as_zero, read_integer, read_price
from feedmill.functions.projection import evaluate_without_codegen
from feedmill.operators.joins import join_nulls_equal, union_by_name
from feedmill.operators.pruning import find_candidate_matches
from feedmill.plans.silver import (
    SALE_KEY,
    VALUE_PARSERS,
    checked_values,
    distinct_sales,
)
from feedmill.quality.profiles import rejected_values
from feedmill.sources.feeds import SALES, Feed
from feedmill.storage.scratch import materialize

Parser = Callable[[Column], Column]

# Matches a time suffix on a date, with optional seconds and time zone.
TIME_OF_DAY_PATTERN = r"[T ][0-9]{1,2}:[0-9]{2}[0-9:.]*+(?:Z|[+-][0-9:]++)?\z"
MONTH_FIRST_FORMATS = ("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "MMM d yyyy")
DAY_FIRST_FORMATS = ("d/M/yyyy", "d.M.yyyy", "d-M-yyyy", "d MMM yyyy")

# For each parser, maps repairable faults to a (regex, replacement) pair.
REWRITE_RULES = {
    read_integer: {
        "unit after number": (r"(?<=[0-9])\s*+\p{L}++\.?\s*+\z", ""),
        "zero fraction": (r"[.,]0{1,2}\s*+\z", ""),
    },
    read_price: {
        "currency sign": (r"\p{Sc}", ""),
        "decimal comma": (r",(?=[0-9]{1,2}\s*+\z)", "."),
        "thousands separator": (r",(?=[0-9]{3}[.,])", ""),
    },
    text.local_phone: {
        "extension": (r"(?i)(?:x|ext).*+\z", ""),
        "area code": (
            r"\A\D*+(?:1\D++)?[0-9]{3}(?=\D*+[0-9]{3}\D*+[0-9]{4}\D*+\z)",
            "",
        ),
    },
    text.email_address: {"doubled @": ("@@++", "@")},
}


def suggest_repairs(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each rejected value with its ``fault`` and, if repairable, a ``suggested_value``.

    Values are aggregated first, so each distinct value is diagnosed once.
    """
    raw_value = col("raw_value")
    column_name = col("column_name")
    columns = checked_values(feed)
    diagnoses = (
        when(column_name == name, _suggest_repair(raw_value, feed, name))
        for name in columns
    )
    rejected = rejected_values(raw, feed).withColumn("diagnosis", coalesce(*diagnoses))
    return rejected.select(
        "table_name", column_name, raw_value, "row_count", "diagnosis.*"
    )


def apply_repairs(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the Bronze rows with rejected values replaced by their suggested repairs, if any."""

    def repair_column(name: str, cleaned: Column) -> Column:
        suggestion = _suggest_repair(col(name), feed, name)["suggested_value"]
        return coalesce(when(cleaned.isNull() & isnotnull(name), suggestion), name)

    return raw.withColumns(
        {
            name: repair_column(name, cleaned)
            for name, cleaned in checked_values(feed).items()
        }
    )


def recoverable_revenue(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly counts and revenue of valid ``sales``, and what repairs would add to each.

    Only rows with a missing or rejected value are repaired and deduplicated. They are then
    anti-joined against the complete sales, so a malformed duplicate of an existing sale is not
    double-counted. ``sales`` is read twice and should be materialized.
    """
    is_incomplete = reduce(
        or_, (value.isNull() for value in checked_values(SALES).values())
    )
    repaired = distinct_sales(apply_repairs(raw.filter(is_incomplete), SALES)).filter(
        "is_valid_record"
    )
    repaired = materialize(repaired.select(*SALE_KEY, "line_revenue"))
    candidates = find_candidate_matches(
        repaired, sales.dropna(subset="quantity"), SALE_KEY
    )
    recovered = join_nulls_equal(
        repaired, candidates.select(*SALE_KEY), SALE_KEY, "anti"
    )
    # Subtract existing sales with a null quantity: they reappear in `repaired`, changed or not.
    existing = sales.withColumn("change", -isnull("quantity").cast("int"))
    combined = union_by_name([existing, recovered.withColumn("change", lit(1))])
    is_recovered = col("change") > 0
    revenue = col("line_revenue")
    return combined.groupBy(truncate_to_month("sale_date").alias("sale_month")).agg(
        count_if(~is_recovered).alias("sale_rows"),
        null_as_zero(F.sum(when(~is_recovered, revenue))).alias("revenue"),
        F.sum("change").alias("recoverable_rows"),
        null_as_zero(F.sum(when(is_recovered, revenue))).alias("recoverable_revenue"),
    )


def _suggest_repair(raw_value: Column, feed: Feed, column_name: str) -> Column:
    """Return ``fault`` and ``suggested_value`` from the first repair that parses successfully."""
    is_date = column_name == feed.date_column
    repairs = (
        _date_repairs(feed)
        if is_date
        else _regex_repairs(VALUE_PARSERS[feed][column_name])
    )

    def diagnose(value: Column) -> Column:
        blank = when(value.rlike(r"\A\s*+\z"), _diagnosis_struct("blank", lit(None)))
        attempts = ((fault, repair(value)) for fault, repair in repairs.items())
        repairable = (
            when(parsed.isNotNull(), _diagnosis_struct(fault, parsed))
            for fault, parsed in attempts
        )
        return coalesce(blank, *repairable, _diagnosis_struct("unreadable", lit(None)))

    return evaluate_without_codegen(diagnose, raw_value)


def _regex_repairs(parser: Parser) -> dict[str, Parser]:
    def repair(pattern: str, replacement: str, value: Column) -> Column:
        return parser(regexp_replace(value, pattern, replacement))

    return {
        fault: partial(repair, *rule) for fault, rule in REWRITE_RULES[parser].items()
    }


def _date_repairs(feed: Feed) -> dict[str, Parser]:
    def parse_without_time(value: Column) -> Column:
        return parse_date(
            regexp_replace(value, TIME_OF_DAY_PATTERN, ""), feed.date_patterns
        )

    return {
        "padded": lambda value: parse_date(
            btrim(value, lit(" \t\r\n")), feed.date_patterns
        ),
        "time of day": parse_without_time,
        "other format": lambda value: parse_date(value, MONTH_FIRST_FORMATS),
        "day first": lambda value: parse_date(value, DAY_FIRST_FORMATS),
    }


def _diagnosis_struct(fault: str, suggestion: Column) -> Column:
    return struct(
        lit(fault).alias("fault"), suggestion.cast("string").alias("suggested_value")
    )
