"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairrent.runtime import new_scratch_path
from fairrent.schema import quoted
from fairrent.sources import files

Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 30 times the memory of the input text batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_supplied = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields lists of Arrow, NumPy or Python columns."""
    _configure_session(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Workers are reused, so release Arrow's unused pool memory for the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def derive_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, then those ``func`` derives from ``column`` for each row."""
    derived_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name.lower() not in derived_schema.names]
    input_columns = list(dict.fromkeys([*keep, column]))
    input_df = df.select(*map(quoted, input_columns))
    output_schema = StructType([*input_df.schema[: len(keep)], *derived_schema])

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns[: len(keep)],
                *func(batch.column(input_columns.index(column))),
            ]

    # Rename columns by position, since ``mapInArrow`` does not support every column name.
    return map_batches(
        input_df.toDF(*(f"c{i}" for i in range(len(input_columns)))),
        process_batches,
        output_schema,
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Group rows into tiles by integer ``keys`` and apply ``func``. Callers must bound tile size.

    ``func`` receives a batch of complete tiles and a slice for each, so small tiles add little
    overhead.
    """

    def process_tiles(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            pending = [batch[starts[-1] :]]
            if len(starts) > 1:
                yield from func(
                    batch[: starts[-1]], list(map(slice, starts, starts[1:]))
                )
        for batch in pending:
            yield from func(batch, [slice(0, len(batch))])

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_tiles, schema
    )


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship the library to the executors once."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _supplied:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("fairrent"), "fairrent")
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _supplied.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
