"""Arrow IPC files of fixed-length token sequences that a trainer can memory-map.

A dataset is a folder of shards and a Parquet ``manifest`` that lists them in order. Each shard
packs concatenated documents into rows of ``sequence_length`` token ids. Its columns are

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits,
- ``attention_mask``: a fixed-size list of booleans, false for the padding in the shard's last row,
- ``doc_ids`` and ``doc_offsets``: the ids and offsets of the documents that start in the row.

Every record batch in a shard except the last has the same number of rows, so any row can be
located from the file footer without a scan.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairrent.llm.batches import Batches, Columns, map_batches
from fairrent.llm.ragged import Ragged
from fairrent.llm.tokenizing import Vocabulary, encoder_for
from fairrent.sources import files

IDS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    shards: int | None = None,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Each task streams one ``doc_id`` range partition into a shard. The shard count follows the
    session's shuffle settings unless ``shards`` is given. Executor loss is safe: every task attempt
    writes a uniquely named file, and only files listed in the manifest, which is written last, are
    committed. Fails if the folder already has a manifest.

    Null or empty text is encoded as ``end_id`` alone. Null ``doc_id`` values sort first, and rows
    with a duplicate ``doc_id`` are all written, ordered by text. Empty input produces an empty
    manifest.
    """
    folder = files.qualify_path(docs.sparkSession, folder)

    def write_shard(batches: Batches) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = encoder_for(vocabulary)
        dtype = np.uint16 if max(encoder.size - 1, end_id) < 1 << 16 else np.uint32
        batches = chain([first_batch], batches)
        encoded = (
            (batch["doc_id"], encoder.encode(batch["text"], end_id))
            for batch in batches
        )
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        counts = _write(
            f"{folder}/{filename}", _rebatch_documents(encoded, sequence_length, dtype)
        )
        yield [[value] for value in (shard_id, filename, *counts)]

    text_df = docs.select(F.col("doc_id").cast("long"), "text")
    partitioned = text_df.repartitionByRange(*([shards] if shards else []), "doc_id")
    schema = "shard int, file string, n_sequences long, n_tokens long"
    shard_df = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"), write_shard, schema
    )
    cumulative_window = Window.orderBy("shard")
    manifest = shard_df.withColumns(
        {
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per shard: its file name, sequence and token counts, and global offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tokenized documents of a dataset, using one task per shard.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers, including the end id).
    """
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = shard["first_token"]
            with TokenFile(f"{folder}/{shard['file']}") as token_file:
                for doc_ids, ids in token_file.documents():
                    yield doc_ids, token_offset + ids.offsets[
                        :-1
                    ], ids.lengths, ids.to_bytes()
                    token_offset += len(ids.values)

    manifest = read_manifest(spark, folder)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(manifest.repartition(manifest.count() or 1), read_shards, schema)


class TokenFile:
    """Random-access reader for one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        filesystem, path = _resolve_location(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))
        last_index = self._reader.num_record_batches - 1
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self):
        return self

    def __exit__(self, *error):
        self.close()

    def close(self) -> None:
        """Close the file. Previously returned sequences remain valid."""
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield batches of document ids and their token ids."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        ids = np.empty(0, "<u4")
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            offsets = Ragged.from_lists(batch["doc_offsets"])
            seq_len = batch["input_ids"].type.list_size
            starts = np.append(
                starts, len(ids) + offsets.owners() * seq_len + offsets.values
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            unpadded = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.append(ids, unpadded.to_numpy())
            # Buffer the last document, since it may continue in the next batch.
            yield doc_ids[:-1], Ragged(ids[: starts[-1]], starts)
            doc_ids = doc_ids[-1:]
            ids = ids[starts[-1] :]
            starts = np.zeros(1, np.int64)
        yield doc_ids, Ragged(ids, np.array([0, len(ids)]))


class TokenDataset:
    """Random-access reader for sequences across all shards, indexed in manifest order.

    Shards are opened lazily and kept in an LRU cache of at most ``max_open`` files.
    """

    def __init__(self, folder: str, max_open: int = 256):
        filesystem, path = _resolve_location(f"{folder}/manifest")
        manifest = (
            parquet.read_table(path, filesystem=filesystem).sort_by("shard").to_pydict()
        )
        self._locations = [f"{folder}/{filename}" for filename in manifest["file"]]
        self._firsts = manifest["first_sequence"]
        self._rows = sum(manifest["n_sequences"])
        self._max_open = max_open
        self._open: dict[int, TokenFile] = {}

    def __enter__(self):
        return self

    def __exit__(self, *error):
        while self._open:
            self._open.popitem()[1].close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of its shard."""
        index = range(self._rows)[index]
        shard_index = bisect_right(self._firsts, index) - 1
        shard = self._open.pop(shard_index, None) or TokenFile(
            self._locations[shard_index]
        )
        if len(self._open) >= self._max_open:
            self._open.pop(next(iter(self._open))).close()
        self._open[shard_index] = shard
        return shard[index - self._firsts[shard_index]]


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to a filesystem and path."""
    if urlparse(location).scheme:
        return fs.FileSystem.from_uri(quote(location, safe="/:@"))
    return fs.LocalFileSystem(), location


def _write(location: str, batches: Batches) -> tuple[int, int]:
    """Write one or more batches to a new file; return the sequence and non-padding token counts."""
    filesystem, path = _resolve_location(location)
    filesystem.create_dir(path.rpartition("/")[0])
    first = next(batches)
    n_sequences = n_tokens = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    return n_sequences, n_tokens


def _rebatch_documents(
    encoded: Iterable[tuple[pa.Array, Ragged]], seq_len: int, dtype: type
) -> Batches:
    """Pack a stream of encoded documents into fixed-size batches. The last may be smaller."""
    batch_tokens = max(1, IDS_PER_BATCH // seq_len) * seq_len
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    ids = np.empty(0, dtype)
    for new_doc_ids, new_tokens in encoded:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        starts = np.append(starts, len(ids) + new_tokens.offsets[:-1])
        ids = np.append(ids, new_tokens.values.astype(dtype))
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(starts, batch_tokens)
            yield _build_record_batch(
                ids[:batch_tokens], doc_ids[:n_docs], starts[:n_docs], seq_len
            )
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - batch_tokens
            ids = ids[batch_tokens:]
    if len(ids):
        yield _build_record_batch(ids, doc_ids, starts, seq_len)


def _build_record_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    mask = np.arange(len(padded)) < len(ids)
    offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                offsets, (starts % seq_len).astype(np.int32)
            ),
        }
    )
