"""Date parsing for multiple vendor formats."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, trunc, try_to_date, when

from feedmill.functions.numbers import matches_regex

ISO_DATE = "yyyy-MM-dd"

# Regex for each date pattern field. Year 0000 is rejected because the calendar has no year 0.
FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a date using the first pattern that fully matches the untrimmed text, else null."""
    return coalesce(*(_parse_with_pattern(text, pattern) for pattern in patterns))


def detect_date_pattern(text: Column, patterns: Sequence[str]) -> Column:
    """Return the pattern that ``parse_date`` uses for the text, or null if none matches."""
    return coalesce(
        *(
            when(_parse_with_pattern(text, pattern).isNotNull(), pattern)
            for pattern in patterns
        )
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal unaffected by the session or system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    # Each failed parse throws a costly JVM exception, so check the format with a regex first.
    tokens = re.findall("[A-Za-z]+|.", pattern)
    regex = "".join(
        FIELD_REGEXES[token] if token.isalpha() else re.escape(token)
        for token in tokens
    )
    is_match = text.contains(tokens[1]) & matches_regex(text, regex)
    if pattern == ISO_DATE:
        return when(is_match, text.try_cast("date"))
    iso_fields = ISO_DATE.split("-")
    if set(iso_fields) <= set(tokens):
        # Casting the fields in ISO order is several times faster than the general date parser.
        fields = (
            text.substr(pattern.index(field) + 1, len(field)) for field in iso_fields
        )
        return when(is_match, concat_ws("-", *fields).try_cast("date"))
    return when(is_match, try_to_date(text, pattern))
