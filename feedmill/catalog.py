"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.analytics import queries as analytics
from feedmill.models import queries as models
from feedmill.plans import queries as plans
from feedmill.quality import queries as quality
from feedmill.streaming import queries as streaming


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name. Each takes ``(spark, data_dir)``; the rest are optional."""
    return {
        name: function
        for module in (plans, quality, analytics, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
