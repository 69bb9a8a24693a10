"""Base classes for streams with a landing directory, declared schema, checkpoint and sink."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairrent.operators.rows import null_non_finite
from fairrent.schema import TABLE_TYPES, to_ddl
from fairrent.sources import files
from fairrent.sources.stores import MicroBatchStore, PartitionedStore, VersionedStore
from fairrent.sources.workspace import Workspace


class FileStream(ABC):
    """A streaming job that reads Parquet files recursively from the ``landing`` directory.

    The checkpoint records which files belong to each micro-batch. On restart, Spark replays the
    last unfinished micro-batch with the same batch id (``instalment``), so ``store`` must be
    idempotent.
    """

    name: str
    table: str
    output_mode = "append"

    def __init__(self, workspace: Workspace, landing: str):
        self.workspace = workspace
        self.spark = workspace.spark
        self.landing = str(landing)
        self.folder = f"{workspace.folder}/streams/{self.name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, instalment: int) -> None:
        """Write one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, trigger_interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or ``availableNow`` if unset."""
        files.make_folder(self.spark, self.landing)
        reader = self.spark.readStream.schema(to_ddl(TABLE_TYPES[self.table]))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream_df = null_non_finite(
            reader.parquet(self.landing, recursiveFileLookup=True)
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all new files, and stop."""
        self.start().awaitTermination()

    def _by_instalment(
        self, name: str, column_types: Mapping[str, str], *partition_cols: str
    ) -> MicroBatchStore:
        folder = f"{self.folder}/{name}"
        return MicroBatchStore(
            self.spark, folder, column_types, partition_cols, self.workspace.gate
        )

    def _versioned(self, name: str) -> VersionedStore:
        return self.workspace.versioned(f"streams/{self.name}/{name}")

    def _by_date(self, name: str, column_types: Mapping[str, str]) -> PartitionedStore:
        return PartitionedStore(self._versioned(name), "batch_date", column_types)


class TableStream(FileStream):
    """A stream that keeps its state in tables, updated exactly once per micro-batch.

    The updates and the batch id are committed atomically, so a replayed micro-batch is skipped.
    """

    @abstractmethod
    def update(self, batch_df: DataFrame, instalment: int) -> None:
        """Apply one micro-batch to the stores."""

    def store(self, batch_df: DataFrame, instalment: int) -> None:
        progress = self._versioned("progress").current()
        if progress and progress.notes["instalment"] == instalment:
            return
        with self.workspace.all_or_nothing() as txn_workspace:
            txn_stream = copy(self)
            txn_stream.workspace = txn_workspace
            with txn_stream._versioned("progress").new_version(instalment=instalment):
                txn_stream.update(batch_df, instalment)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, as the minimum row of its first micro-batch. Requires 'update' mode.

    Streaming ``dropDuplicates`` would keep an arbitrary row and send all duplicates of a key to one
    task. Aggregating instead reduces them before the shuffle. Key state never expires.
    """
    # In a stream this is the micro-batch start time, restored from the checkpoint on restart.
    timestamped_df = stream_df.withColumn("seen_at", F.current_timestamp())
    per_key_df = timestamped_df.groupBy(*keys).agg(
        F.min(F.struct("seen_at", *stream_df.columns)).alias("first"),
        F.max("seen_at").alias("last_seen_at"),
    )
    return (
        per_key_df.where("first.seen_at = last_seen_at")
        .select("first.*")
        .drop("seen_at")
    )
