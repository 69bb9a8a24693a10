"""Shared helpers for the predefined queries."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.runtime import new_scratch_path
from fairrent.sources.workspace import Workspace

PER_DAY = ("batch_date",)


def create_scratch_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace that reads from ``data_dir`` and writes to a new shared directory."""
    return Workspace(spark, data_dir, new_scratch_path(spark, "workspace"))


def scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored batches, tagged with stations and scored by the live model."""
    workspace = create_scratch_workspace(spark, data_dir)
    return workspace.live_scorer()(workspace.tables["listings"])


def literal_column(name: str, value: Any, data_type: str) -> Column:
    """Return a named literal column cast to the given SQL type."""
    return F.lit(value).cast(data_type).alias(name)
