"""Column expressions for parsing a CSV line into fields.

``from_csv`` requires a fixed field count and does not expose the actual count. Vendor files vary
in their number of columns, and the count is needed to detect malformed lines.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from feedmill.functions.text import empty_as_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUOTED_TEXT_REGEX = '(?:[^"]++|"")*+'


def split_fields(line: Column, separator: str = ",") -> Column:
    """The line's fields, quotes still on. An unclosed quote runs to the end of the line."""
    sep_regex = re.escape(separator)
    field_regex = lit(f'{sep_regex}((?:"{QUOTED_TEXT_REGEX})?+[^{sep_regex}]*+)')
    quote_aware_fields = regexp_extract_all(concat(lit(separator), line), field_regex)
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, sep_regex, -1)
    )


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unquoted = regexp_replace(field, f'\\A"({QUOTED_TEXT_REGEX})"?', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return empty_as_null(when(field.startswith('"'), unescaped).otherwise(field))


def header_names(line: Column) -> Column:
    """Parse the raw column names from a header line, stripping any leading byte-order mark."""
    without_bom = regexp_replace(line, f"\\A{BYTE_ORDER_MARK}", "")
    return transform(split_fields(without_bom), field_value)
