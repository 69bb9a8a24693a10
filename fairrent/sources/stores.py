"""Storage for job outputs. Every store is safe against reruns and crashes.

A store supports a single writer and any number of readers. Stores never delete data:
``find_superseded_dirs`` lists the directories that are safe to clean up.
"""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairrent.runtime import create_local_df, write_partitioned
from fairrent.schema import to_ddl
from fairrent.sources import files

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "version="
_VERSION_NAME = re.compile(f"{_VERSION_PREFIX}[0-9]+")


@dataclass
class Version:
    """A single write to a versioned store.

    ``parts`` lists the directories that make up the table at this version, relative to the store.
    They may belong to earlier versions, so a small change does not rewrite unchanged data.
    """

    store: "VersionedStore"
    name: str
    parts: list[str]
    notes: dict[str, Any]

    @property
    def number(self) -> int:
        return _parse_version_number(self.name)

    @property
    def folder(self) -> str:
        return f"{self.store.folder}/{self.name}"

    def read(self) -> DataFrame:
        """Read the rows that ``VersionedStore.publish`` wrote to this version's own directory."""
        schema = StructType.fromJson(self.notes["schema"])
        return self.store.spark.read.schema(schema).parquet(self.folder)


@dataclass(frozen=True)
class VersionedStore:
    """Stores numbered versions, each in a new directory that is visible once it has a commit marker.

    A job can therefore read one version while writing the next, and a failed write has no effect.
    If ``gate`` (a transaction marker path) is set, other readers see new versions only once that
    file also exists, which allows an atomic commit across several stores.
    """

    spark: SparkSession
    folder: str
    gate: str | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        names = (f"{_VERSION_PREFIX}{number}" for number in range(self._begun(), 0, -1))
        return next(filter(None, map(self.committed, names)), None)

    def committed(self, name: str) -> Version | None:
        """Return the named version, or None if it is not committed."""
        marker_path = f"{self.folder}/{name}/{_COMMIT_MARKER}"
        if not files.exists(self.spark, marker_path):
            return None
        commit = json.loads(files.read_text(self.spark, marker_path))
        txn_marker = commit.pop("gate")
        is_other_txn = txn_marker not in (None, self._relative_gate())
        if is_other_txn and not files.exists(self.spark, f"{self.folder}/{txn_marker}"):
            return None
        return Version(self, name, **commit)

    def parts(self) -> list[str]:
        """Return the current version's parts, or an empty list before the first commit."""
        version = self.current()
        return version.parts if version else []

    def read(self, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns of the latest published version; empty if there is none."""
        version = self.current()
        return (
            version.read().select(*column_types)
            if version
            else create_local_df(self.spark, [], column_types)
        )

    @contextmanager
    def new_version(
        self, retained_parts: Sequence[str] = (), **notes: Any
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        number = self._begun() + 1
        files.make_folder(self.spark, self._claim(number))
        name = f"{_VERSION_PREFIX}{number}"
        version = Version(self, name, [*retained_parts, name], notes)
        yield version
        commit = {
            "parts": version.parts,
            "notes": version.notes,
            "gate": self._relative_gate(),
        }
        files.publish_text(
            self.spark, version.folder, _COMMIT_MARKER, json.dumps(commit)
        )

    def publish(
        self, df: DataFrame, retained_parts: Sequence[str] = (), **notes: Any
    ) -> None:
        """Write ``df`` as the next version and record its row count in ``notes["rows"]``."""
        with self.new_version(
            retained_parts, schema=df.schema.jsonValue(), **notes
        ) as version:
            observation = Observation()
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                version.folder
            )
            version.notes |= observation.get

    def superseded(self) -> Iterator[str]:
        """Yield the directories of earlier versions that the current version does not reference."""
        current = self.current()
        if current is None:
            return
        referenced = set(current.parts)
        ancestor_dirs = {
            str(parent) for part in referenced for parent in PurePosixPath(part).parents
        }
        pending = list(takewhile(lambda name: name != current.name, self._names()))
        for path in pending:
            if path in ancestor_dirs:
                pending += _list_partition_dirs(self.spark, self.folder, path)
            elif path not in referenced:
                yield f"{self.folder}/{path}"

    def _relative_gate(self) -> str | None:
        return self.gate and posixpath.relpath(self.gate, self.folder)

    def _claim(self, number: int) -> str:
        return f"{self.folder}/_begun/{number}"

    def _begun(self) -> int:
        """Count the versions ever started, using binary search to avoid a directory listing."""

        def is_unclaimed(number: int) -> bool:
            return not files.exists(self.spark, self._claim(number))

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def _names(self) -> list[str]:
        names = files.list_names(self.spark, self.folder)
        return sorted(filter(_VERSION_NAME.fullmatch, names), key=_parse_version_number)


def _parse_version_number(version_name: str) -> int:
    return int(version_name.removeprefix(_VERSION_PREFIX))


def _list_partition_dirs(spark: SparkSession, root: str, *paths: str) -> list[str]:
    """List the 'column=value' directories directly under ``paths``, all relative to ``root``."""
    return [
        f"{path}/{name}"
        for path in paths
        for name in files.list_names(spark, f"{root}/{path}")
        if "=" in name
    ]


def find_superseded_dirs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the superseded directories of every versioned store at or under ``folder``."""
    names = files.list_names(spark, folder, folders_only=True)
    if any(map(_VERSION_NAME.fullmatch, names)):
        yield from VersionedStore(spark, folder).superseded()
    else:
        for name in sorted(names):
            yield from find_superseded_dirs(spark, f"{folder}/{name}")


@dataclass(frozen=True)
class PartitionedStore:
    """A table partitioned by ``key``, with dynamic partition overwrite semantics.

    Each write creates a version with its own partition directories, and its commit lists the
    current ones. Unlike an in-place overwrite, this never exposes a partially written partition.
    """

    versions: VersionedStore
    key: str
    types: Mapping[str, str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    subkeys: Sequence[str] = ()

    def replace(
        self, df: DataFrame, gather: bool = False, covering: Iterable[Any] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``covering``.

        If ``gather`` is set, rows are first rebalanced into evenly sized files, so that each task
        does not write a small file for every partition.
        """
        with self.versions.new_version() as version:
            new_parts = self._write(df, version, gather)
            replaced_keys = {_parse_partition_key(part) for part in new_parts} | {
                f"{self.key}={v}" for v in covering
            }
            retained_parts = [
                part
                for part in self.versions.parts()
                if _parse_partition_key(part) not in replaced_keys
            ]
            version.parts = retained_parts + new_parts

    def add(self, df: DataFrame, gather: bool = False) -> None:
        """Append ``df``, keeping existing rows in its partitions. See ``replace`` for ``gather``."""
        with self.versions.new_version() as version:
            version.parts = self.versions.parts() + self._write(df, version, gather)

    def keys(self, **filters: Iterable[Any]) -> list[str]:
        """Return the distinct partition key values of ``locations`` as sorted strings."""
        return list(
            dict.fromkeys(
                _parse_partition_key(part).partition("=")[2]
                for part in self._parts(filters)
            )
        )

    def locations(self, **filters: Iterable[Any]) -> list[str]:
        """Return the current partition paths in key order, optionally filtered by partition value."""
        return [f"{self.versions.folder}/{part}" for part in self._parts(filters)]

    def read(self, **filters: Iterable[Any]) -> DataFrame:
        """Read the declared columns from ``locations`` without listing any other directory."""
        spark = self.versions.spark
        root = self.versions.folder
        paths = self.locations(**filters)
        return _read_folders(
            spark, paths, self.types, root, self.format, **self.options
        )

    def _parts(self, filters: Mapping[str, Iterable[Any]]) -> list[str]:
        parts = sorted(self.versions.parts(), key=_parse_partition_key)
        for column, values in filters.items():
            dir_names = {f"{column}={value}" for value in values}
            parts = [part for part in parts if dir_names.intersection(part.split("/"))]
        return parts

    def _write(self, df: DataFrame, version: Version, gather: bool) -> list[str]:
        partition_cols = [self.key, *self.subkeys]
        df = df.hint("rebalance", *partition_cols) if gather else df
        write_partitioned(
            df, version.folder, partition_cols, self.format, **self.options
        )
        new_parts = [version.name]
        for _ in partition_cols:
            new_parts = _list_partition_dirs(
                self.versions.spark, self.versions.folder, *new_parts
            )
        return new_parts


def _read_folders(
    spark: SparkSession,
    paths: list[str],
    column_types: Mapping[str, str],
    root: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    if not paths:
        return create_local_df(spark, [], column_types)
    return spark.read.load(
        paths, file_format, to_ddl(column_types), basePath=root, **options
    ).select(*column_types)


def _parse_partition_key(path: str) -> str:
    """Return the partition segment of a path such as 'version=3/batch_date=2025-03-03/...'."""
    return path.split("/")[1]


@dataclass(frozen=True)
class MicroBatchStore:
    """An idempotent sink for streaming output. Rewriting a micro-batch replaces only its own rows.

    Each micro-batch is committed independently, so write cost does not grow with the history.
    """

    spark: SparkSession
    folder: str
    types: Mapping[str, str]
    keys: Sequence[str] = ()
    gate: str | None = None

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch, partitioned by ``keys``."""
        with self._store(f"instalment={batch_id}").new_version() as version:
            write_partitioned(df, version.folder, self.keys)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the declared columns of the given micro-batches, or of all of them by default."""
        if batch_ids is None:
            names = files.list_names(self.spark, self.folder)
        else:
            names = [f"instalment={batch_id}" for batch_id in batch_ids]
        versions = filter(None, (self._store(name).current() for name in names))
        paths = [version.folder for version in versions]
        return _read_folders(self.spark, paths, self.types, self.folder)

    def _store(self, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.folder}/{name}", self.gate)


@dataclass(frozen=True)
class RecordStore:
    """A JSON Lines table of run metadata records."""

    spark: SparkSession
    folder: str
    types: Mapping[str, str]

    def put(self, name: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Write the records to ``<name>.json``, overwriting the file if it exists."""
        lines = (json.dumps(record, default=str) + "\n" for record in records)
        files.write_text(self.spark, f"{self.folder}/{name}.json", "".join(lines))

    def add(self, df: DataFrame) -> None:
        """Append records atomically: they become visible only after all are written."""
        name = uuid.uuid4().hex
        staging_dir = f"{self.folder}/_draft-{name}"
        df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(
            staging_dir
        )
        files.move(self.spark, staging_dir, f"{self.folder}/{name}")

    def read(self) -> DataFrame:
        """Read all records, or return an empty DataFrame if none have been written."""
        if not files.exists(self.spark, self.folder):
            return create_local_df(self.spark, [], self.types)
        return self.spark.read.schema(to_ddl(self.types)).json(
            self.folder, recursiveFileLookup=True
        )
