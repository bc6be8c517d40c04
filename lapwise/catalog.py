"""Registry of the queries that can be run by name on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapwise.analytics import queries as analytics
from lapwise.jobs import queries as jobs
from lapwise.models import queries as models
from lapwise.plans import queries as tables
from lapwise.quality import queries as quality


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `(spark, data_dir)` functions defined in each `queries` module, keyed by name."""
    return {
        name: function
        for module in (tables, analytics, quality, models, jobs)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
