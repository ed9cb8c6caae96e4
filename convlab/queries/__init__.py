"""Predefined queries: functions that take `(spark, data_dir)` and read the tables listed in `convlab.schema`.

Queries that run a job write to a new directory under `spark.checkpoint.dir`. To choose the destination or
resume a run, call the job in `convlab.plans` or `convlab.streaming` directly.

Queries that can be expressed in SQL have a matching `<NAME>_SQL` constant: a DuckDB reference implementation
written for clarity rather than scale. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "raw_log",
    "labels",
    "apps",
    "history",
    "onehot",
    "hashing",
    "saved_models",
    "evaluation",
    "estimates",
    "training",
    "experiments",
    "upkeep",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
