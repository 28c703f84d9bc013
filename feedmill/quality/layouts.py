"""Schema drift detection and corrupt record diagnostics for vendor files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    element_at,
    floor,
    format_string,
    left,
    length,
    lit,
    overlay,
    regexp_count,
    repeat,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedmill.functions.csv import QUOTED_TEXT_REGEX, field_value, split_fields
from feedmill.functions.numbers import matches_regex
from feedmill.functions.text import vendor_of
from feedmill.sources.landing import LandedFiles, column_positions, missing_columns


def header_drift(landed: LandedFiles) -> DataFrame:
    """Compare each header that a vendor has sent records under with the feed schema.

    Ingestion tolerates schema drift, so the values of a renamed column are silently dropped.
    ``dropped_values`` counts the values that well-formed records had in ``unknown_fields``.
    """

    def unmapped_fields(array_column: str) -> Column:
        return F.filter(
            array_column, lambda _, index: ~array_contains("positions", index)
        )

    dropped_count = size(
        array_compact(transform(unmapped_fields("fields"), field_value))
    )
    file_stats = (
        landed.records()
        .groupBy("file_id", "file_name")
        .agg(
            count("*").alias("records"),
            F.sum(when(col("is_corrupt"), 0).otherwise(dropped_count)).alias(
                "dropped_values"
            ),
            F.min("landed_at").alias("landed_at"),
        )
    )
    header_stats = (
        file_stats.join(landed.headers, ["file_id", "file_name"], "left")
        .groupBy(vendor_of("file_name").alias("vendor"), "header")
        .agg(
            count_distinct("file_name").alias("files"),
            F.sum("records").alias("records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.sum("dropped_values").alias("dropped_values"),
        )
    )
    mapped_positions = array_remove("positions", -1)
    missing = missing_columns(col("positions"), landed.feed)
    return header_stats.withColumn(
        "positions", column_positions(col("header"), landed.feed)
    ).select(
        lit(landed.feed.name).alias("feed"),
        "vendor",
        array_join("header", ",", "").alias("header"),
        array_join(missing, ",").alias("missing_columns"),
        concat_ws(",", unmapped_fields("header")).alias("unknown_fields"),
        (mapped_positions != sort_array(mapped_positions)).alias("is_reordered"),
        *header_stats.drop("vendor", "header").columns,
    )


def diagnose_corrupt_records(landed: LandedFiles) -> DataFrame:
    """Return each corrupt line with its ``fault`` and, where possible, a ``repaired_line``.

    A repair is suggested only if it loses no values and matches the header's field count.
    """
    line = col("line_text")
    expected_count = col("expected_fields")
    repairable = (
        when(
            size(split_fields(repaired)) == expected_count,
            _diagnosis_struct(fault, repaired),
        )
        for fault, repaired in _line_repairs().items()
    )
    unrepairable_checks = {
        "no header": expected_count == 0,
        "not a record": (col("found_fields") == 1) & ~line.rlike(r'\A"?[\p{L}\p{N}]'),
        "unbalanced quotes": regexp_count(line, lit('"')) % 2 == 1,
        "cut short": col("found_fields") < expected_count,
        "extra fields": col("found_fields") > expected_count,
    }
    unrepairable = (
        when(check, _diagnosis_struct(fault, None))
        for fault, check in unrepairable_checks.items()
    )
    return (
        landed.records()
        .filter("is_corrupt")
        .withColumns(
            {
                "feed": lit(landed.feed.name),
                "diagnosis": coalesce(*repairable, *unrepairable),
            }
        )
        .select("feed", "file_name", "line_no", "line_text", "diagnosis.*")
    )


def _line_repairs() -> dict[str, Column]:
    """Map each repairable fault to an expression that repairs a line assumed to have that fault."""
    line = col("line_text")
    fields = col("fields")
    expected_count = col("expected_fields")
    last_field = element_at(fields, -1)
    last_field_start = length(line) - length(last_field) + 1
    has_unclosed_quote = matches_regex(last_field, f'"{QUOTED_TEXT_REGEX}')
    first_half = left(line, floor(length(line) / 2))
    extra_text = concat_ws("", F.slice(fields, expected_count + 1, size(fields)))
    return {
        "semicolons": concat_ws(
            ",", transform(split_fields(line, ";"), _quote_if_contains_comma)
        ),
        "unclosed quote": when(
            has_unclosed_quote, overlay(line, lit(""), last_field_start, 1)
        ),
        "written twice": when(line == repeat(first_half, 2), first_half),
        "trailing commas": when(
            extra_text == "", concat_ws(",", F.slice(fields, 1, expected_count))
        ),
    }


def _quote_if_contains_comma(field: Column) -> Column:
    quoted = format_string('"%s"', replace(field, lit('"'), lit('""')))
    return when(field.contains(",") & ~field.startswith('"'), quoted).otherwise(field)


def _diagnosis_struct(fault: str, repaired: Column | None) -> Column:
    repaired_line = lit(repaired).cast("string").alias("repaired_line")
    return struct(lit(fault).alias("fault"), repaired_line)
