"""Named queries that run the operators and jobs with default settings on a directory of tables.

A query is a public function that takes ``(spark, data_dir)`` in one of the query modules. Each
module has a matching ``*_sql`` module with the equivalent DuckDB SQL under the query's uppercase
name. This reference SQL favors clarity over scalability, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotravel.plans import (
    baskets,
    estimates,
    jobs,
    log,
    models,
    network,
    pairs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (jobs, log, pairs, baskets, network, streams, estimates, models)


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
