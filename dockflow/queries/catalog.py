"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockflow.queries import (
    bikes,
    crawl,
    demand,
    network,
    stations,
    stores,
    streams,
    supply,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (crawl, stores, bikes, stations, network, demand, supply, streams)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
