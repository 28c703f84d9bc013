"""Numeric parsing for vendor text, and arithmetic that is exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    octet_length,
    try_divide,
    try_mod,
    when,
)

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(38,2)"

INTEGER_REGEX = r"[+-]?[0-9]++"
PLAIN_DECIMAL_REGEX = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
DECIMAL_REGEX = PLAIN_DECIMAL_REGEX + r"(?:[eE][+-]?[0-9]++)?"


def matches_regex(text: Column, regex: str, padded: bool = False) -> Column:
    """Check whether the text fully matches ``regex``; ``padded`` allows surrounding whitespace."""
    padding = r"\s*+" if padded else ""
    return text.rlike(rf"\A{padding}{regex}{padding}\z")


def read_integer(text: Column) -> Column:
    """Parse an optionally signed integer; return null for "2 pcs", "1.0" or 32-bit overflow."""
    # Most quantities are a single digit, which the cast validates correctly without a regex.
    is_candidate = (octet_length(text) == 1) | matches_regex(
        text, INTEGER_REGEX, padded=True
    )
    return when(is_candidate, text.try_cast("int"))


def read_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to cents; null for "$5", "4,45" or overflow."""
    price = text.try_cast(PRICE_TYPE)
    # A decimal cast would expand every zero of "1e-99999999" before rounding it to zero.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(matches_regex(text, PLAIN_DECIMAL_REGEX, padded=True), price).when(
        matches_regex(text, DECIMAL_REGEX, padded=True),
        when(is_near_zero, lit(0).cast(PRICE_TYPE)).otherwise(price),
    )


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return the exact quotient rounded once, half away from zero, or null if the divisor is 0.

    Spark rounds a high-precision decimal quotient to six places, so double rounding would turn
    0.0049999 into 0.01. Subtracting the remainder first makes the division exact at ``scale + 1``
    decimal places, and the last digit alone determines the rounding. ``scale`` must be at most 3.
    """
    modulus = divisor * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(try_divide(dividend - try_mod(dividend, modulus), divisor), scale)


def mean_to_cents(amount: Column | str) -> Column:
    """Aggregate non-null amounts into their exact mean, rounded to cents."""
    return rounded_ratio(F.sum(amount), count(amount), 2).cast(AMOUNT_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the change as a percentage of ``abs(previous)``, or null if ``previous`` is 0."""
    return 100 * safe_divide(current - previous, F.abs(previous))


def null_as_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))
