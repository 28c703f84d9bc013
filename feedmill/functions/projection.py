"""Helpers that control how Spark evaluates expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def evaluate_once(**columns: Column) -> Column:
    """Return a select expression that adds the named columns, evaluating each once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a date would be
    reparsed for every predicate that references it. A generator blocks this pushdown, and a
    single-row generator still supports whole-stage code generation.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def evaluate_without_codegen(func: Callable[[Column], Column], value: Column) -> Column:
    """Evaluate ``func(value)`` in interpreted mode; intended for branches that few rows reach.

    Inlining a long expression makes the generated method too large for the JVM to compile, which
    slows down every row. The body of a higher-order function is excluded from code generation.
    """
    return transform(array(value), func)[0]
