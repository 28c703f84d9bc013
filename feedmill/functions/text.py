"""Normalization of codes, names and contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    substring_index,
    trim,
    upper,
    when,
)

# A valid address has exactly one @, a non-empty local part, and a dot inside the domain.
EMAIL_REGEX = r"^[^@]+@[^@]+\.[^@]+$"
PHONE_DIGITS = 7


def product_code(text: Column | str) -> Column:
    """Trim and uppercase a product ID."""
    return upper(trim(text))


def title_case(text: Column | str) -> Column:
    """Title-case each space-separated word: "o'VEL-dor jr" becomes "O'vel-dor Jr"."""
    return initcap(lower(text))


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def trim_or_default(text: Column | str, default: str) -> Column:
    """Trim the text, falling back to ``default`` if the result is empty or null."""
    return coalesce(empty_as_null(trim(text)), lit(default))


def normalize_to_letters(text: Column | str) -> Column:
    """Keep only ASCII letters, lowercased, so that "Product ID" matches "product_id"."""
    return lower(regexp_replace(text, "[^A-Za-z]+", ""))


def normalize_id(text: Column | str) -> Column:
    """Keep only an ID's ASCII letters and digits, lowercased; return null if there are none."""
    return empty_as_null(lower(regexp_replace(text, "[^A-Za-z0-9]+", "")))


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address; return null if its format is invalid."""
    return when(text.rlike(EMAIL_REGEX), lower(trim(text)))


def local_phone(text: Column) -> Column:
    """Format as ``ddd-dddd``, ignoring non-digits; null unless there are exactly seven digits."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits) == PHONE_DIGITS, overlay(digits, lit("-"), 4, 0))


def vendor_of(source_file: Column | str) -> Column:
    """Extract the vendor from a file name: the prefix before the first underscore."""
    return substring_index(source_file, "_", 1)
