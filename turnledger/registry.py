"""Registry of all queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnledger.analysis import queries as analysis
from turnledger.dashboards import queries as dashboards
from turnledger.learning import queries as learning
from turnledger.maintenance import queries as maintenance
from turnledger.plans import queries as plans
from turnledger.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, dashboards, analysis, maintenance, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
