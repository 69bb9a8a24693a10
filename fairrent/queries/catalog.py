"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairrent.queries import (
    drift,
    features,
    ingest,
    jobs,
    models,
    operations,
    quality,
    scoring,
    streams,
    training_data,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    ingest,
    training_data,
    features,
    scoring,
    quality,
    drift,
    operations,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
