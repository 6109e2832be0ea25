"""Registry of all queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.history import queries as history
from starmart.jobs import queries as jobs
from starmart.models import queries as models
from starmart.network import queries as network
from starmart.plans import queries as plans
from starmart.plans import steps
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        sources,
        plans,
        jobs,
        history,
        quality,
        reports,
        network,
        models,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
