"""Read input tables from a directory with one ``<name>.parquet`` file or directory per table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fairrent.operators.rows import null_non_finite
from fairrent.schema import TABLE_TYPES, to_ddl
from fairrent.sources import files


class TableReader:
    """Read-only access to the tables in ``schema.TABLE_TYPES``, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str, ignored: Collection[str] = ()):
        self.spark, self._ignored = spark, ignored
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        """Return the table's expected path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists and is not ignored."""
        return name not in self._ignored and files.exists(
            self.spark, self.location(name)
        )

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns in the table's files. Missing declared columns are read as null."""
        return self.spark.read.parquet(self.location(name)).columns

    def raw(self, name: str) -> DataFrame:
        """Read the table as stored, so filters on numeric columns can be pushed down to the scan."""
        return self.spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
            self.location(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table, replacing NaN and infinite values with null."""
        return null_non_finite(self.raw(name))
