"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskmill.queries import (
    audits,
    drift,
    features,
    governance,
    labels,
    loading,
    performance,
    portfolio,
    preprocessing,
    scoring,
    splits,
    streams,
    training,
)

_DATA_TOPICS = (loading, audits, features, labels, splits, portfolio, streams)
_MODEL_TOPICS = (preprocessing, training, scoring, performance, drift, governance)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _DATA_TOPICS + _MODEL_TOPICS
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
