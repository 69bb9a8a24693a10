"""Execution helpers: shared directory, reliable checkpoints, size-checked broadcasts, concurrency."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairrent.schema import to_ddl, quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

_writing_sessions = []
_writing_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then uses a temporary directory removed at exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fairrent-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Preferable for wide tables that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``rows`` partitioned by ``partition_cols``, using concurrent writers to avoid a sort.

    By default each task first sorts its rows by partition, which takes many times the size of its
    compressed input. Here it sorts only the rows remaining after ``MAX_OPEN_FILES`` partitions are open.
    """
    with _concurrent_output_writers(rows.sparkSession):
        rows.write.partitionBy(*partition_cols).save(path, file_format, **options)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session sets its own limit.

    A write must run with the setting it was planned with, so only the last write to finish unsets it.
    """
    session = spark._jsparkSession
    with _writing_lock:
        owns_setting = (
            session in _writing_sessions
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _writing_sessions.append(session)
    try:
        yield
    finally:
        if owns_setting:
            with _writing_lock:
                _writing_sessions.remove(session)
                if session not in _writing_sessions:
                    spark.conf.unset(OPEN_FILES_SETTING)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limits.

    The size is observed during checkpointing. Larger tables get a sort-merge join hint, so both
    sides are shuffled and adaptive query execution splits skewed partitions.
    """
    text_cols = [
        quoted(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    text_bytes = " + ".join(
        ["0", *(f"coalesce(sum(octet_length({name})), 0)" for name in text_cols)]
    )
    size_check = (
        f"count(1) <= {max_rows} AND {text_bytes} <= {MAX_BROADCAST_TEXT_BYTES} AS fits"
    )
    observation = Observation()
    materialized = materialize(rows.observe(observation, F.expr(size_check)))
    return (
        F.broadcast(materialized)
        if observation.get["fits"]
        else materialized.hint("merge")
    )


def collect_at_most(
    rows: DataFrame, max_rows: int, description: str
) -> list[dict[str, Any]]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return table.to_pylist()


def create_local_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a few local records without a Python worker; missing keys become null."""
    schema = StructType.fromDDL(to_ddl(column_types))
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Actions inherit the caller's job group and tags. A failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
