"""Query registry. Each public function in these modules is a query taking a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starforge.jobs import arrivals_queries, listening_queries, music_queries
from starforge.learning import queries as learning
from starforge.plans import queries as plans
from starforge.quality import queries as quality
from starforge.reports import queries as reports
from starforge.sources import queries as sources
from starforge.streaming import queries as streaming

_MODULES = (
    sources,
    music_queries,
    listening_queries,
    arrivals_queries,
    plans,
    quality,
    reports,
    streaming,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
