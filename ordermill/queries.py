"""Registry of built-in queries by name. Each query takes a SparkSession and a directory of Parquet exports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import queries as jobs
from ordermill.learning import queries as learning
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.reports import queries as reports
from ordermill.sources import queries as sources
from ordermill.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, warehouse, sources, quality, reports, jobs, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
