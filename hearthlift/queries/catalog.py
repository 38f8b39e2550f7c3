"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "deliveries",
    "households",
    "audiences",
    "responses",
    "training",
    "propensity",
    "forests",
    "scores",
    "lift",
    "adjustment",
    "replicates",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a topic's module, in definition order."""
    module = import_module(f"{__package__}.{topic}")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
