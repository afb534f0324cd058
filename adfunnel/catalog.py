"""Registry of built-in queries by name. Each takes a SparkSession and an input directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adfunnel.models import queries as models
from adfunnel.plans.estimates import queries as estimates
from adfunnel.plans.ingest import queries as ingest
from adfunnel.plans.performance import queries as performance
from adfunnel.plans.quality import queries as quality
from adfunnel.plans.reports import queries as reports
from adfunnel.plans.visitors import queries as visitors
from adfunnel.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        reports,
        streaming,
        quality,
        performance,
        visitors,
        estimates,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
