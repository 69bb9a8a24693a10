"""Rent model registry: a table of versions, with each model's trees stored as a table of nodes."""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.times import utc_now
from fairrent.model import trees
from fairrent.model.scoring import RentModel
from fairrent.operators.encoding import CODE_TYPES, build_label_codes
from fairrent.operators.rows import union_by_name
from fairrent.runtime import broadcast_if_small, collect_at_most, create_local_df
from fairrent.schema import TABLE_TYPES, to_ddl
from fairrent.sources import files
from fairrent.sources.stores import VersionedStore
from fairrent.sources.tables import TableReader

# Model size is bounded by hyperparameters, not data volume. This limit allows four times the
# largest default model (1,000 full trees of depth 9).
MAX_MODEL_NODES = 4_100_000

_PIN_TYPES = {"model_version": "bigint", "run_id": "string", "pinned_at": "string"}
_CATEGORY_LIST_COLUMNS = {"property_type": "property_types", "station": "station_names"}


def new_run_id() -> str:
    """Generate a unique id for a training run."""
    return uuid.uuid4().hex


class ModelRegistry:
    """Registry of models from the optional ``input_tables`` and models published to ``folder``.

    Models from the input tables store their category labels in the version row. Published models
    store them in a separate table alongside the nodes, so label cardinality is not limited.
    """

    def __init__(
        self, spark: SparkSession, folder: str, input_tables: TableReader | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._supplied = input_tables
        self._store = VersionedStore(spark, f"{folder}/versions")

    def versions(self) -> DataFrame:
        """Return one row per registered model."""
        if self._store.current() or not (
            self._supplied and self._supplied.has("model_versions")
        ):
            return self._store.read(TABLE_TYPES["model_versions"])
        return self._supplied.raw("model_versions")

    def pins(self) -> DataFrame:
        """Return every version that has been live, with the time it was pinned."""
        pins = create_local_df(self._spark, self._pins(), _PIN_TYPES)
        return pins.withColumn("pinned_at", F.col("pinned_at").cast("timestamp_ntz"))

    def live_model(self) -> RentModel:
        """Load the highest pinned version, or the highest version overall if none is pinned."""
        entry = self._live_entry()
        if entry is None:
            raise LookupError("No rent model is registered")
        return self._load(entry)

    def model_of(self, run_id: str) -> RentModel:
        """Load the highest version with the given run id."""
        return self._load(self._entry_of(run_id))

    def all_models(self) -> Iterator[RentModel]:
        """Iterate over all registered models, loading each one lazily."""
        return map(self._load, self.versions().toLocalIterator())

    def pin(self, run_id: str) -> int:
        """Pin the highest version with the given run id, unpin all others, and return its number.

        An unknown run id raises ``LookupError`` and leaves the registry unchanged.
        """
        version = self._entry_of(run_id).model_version
        self._move_pin(self.versions(), version, run_id)
        return version

    def publish(self, model: RentModel, run_id: str) -> RentModel:
        """Register a model as the next version, pin it exclusively, and return the versioned model.

        Trees and labels are written first and the pin is updated in a single commit, so a failure
        at any point leaves the live model unchanged.
        """
        existing_versions = self.versions()
        folder = self._model_folder(run_id)
        version = (existing_versions.agg(F.max("model_version")).first()[0] or 0) + 1
        nodes = (
            {"model_version": version, "tree_no": tree_no, **node}
            for tree_no, tree in enumerate(model.trees)
            for node in trees.to_nodes(tree)
        )
        nodes_df = create_local_df(self._spark, nodes, TABLE_TYPES["model_nodes"])
        nodes_df.coalesce(1).write.parquet(f"{folder}/nodes")
        model.codes.write.parquet(f"{folder}/labels")

        entry = {
            "model_version": version,
            "run_id": run_id,
            "published_at": utc_now(),
            "training_completed": True,
            "base_score": model.base_score,
        }
        entry_df = create_local_df(self._spark, [entry], TABLE_TYPES["model_versions"])
        self._move_pin(union_by_name(existing_versions, entry_df), version, run_id)
        return replace(model, version=version, run_id=run_id)

    def _live_entry(self) -> Row | None:
        return (
            self.versions().orderBy(F.desc("pinned"), F.desc("model_version")).first()
        )

    def _entry_of(self, run_id: str) -> Row:
        run_versions = self.versions().where(F.col("run_id") == run_id)
        entry = run_versions.orderBy(F.desc("model_version")).first()
        if entry is None:
            raise LookupError(f"No registered model has the run id {run_id!r}")
        return entry

    def _pins(self) -> list[dict[str, Any]]:
        """Return the pin history. An input-table model uses its publish time as its pin time."""
        if current := self._store.current():
            return current.notes["pins"]
        entry = self._live_entry()
        return (
            [_make_pin_record(entry.model_version, entry.run_id, entry.published_at)]
            if entry
            else []
        )

    def _move_pin(self, versions: DataFrame, version: int, run_id: str) -> None:
        updated_versions = versions.withColumn(
            "pinned", F.col("model_version") == version
        )
        pins = [*self._pins(), _make_pin_record(version, run_id, utc_now())]
        self._store.publish(updated_versions.coalesce(1), pins=pins)

    def _model_folder(self, run_id: str) -> str:
        return f"{self._folder}/models/run-{quote(run_id, safe='')}"

    def _nodes_and_codes(self, entry: Row) -> tuple[DataFrame, DataFrame]:
        spark = self._spark
        folder = self._model_folder(entry.run_id)
        if self._supplied is None or files.exists(spark, folder):
            nodes = spark.read.schema(to_ddl(TABLE_TYPES["model_nodes"])).parquet(
                f"{folder}/nodes"
            )
            codes = spark.read.schema(to_ddl(CODE_TYPES)).parquet(f"{folder}/labels")
            return nodes, broadcast_if_small(codes)
        nodes = self._supplied.raw("model_nodes").where(
            f"model_version = {entry.model_version}"
        )
        labels = {
            name: entry[column] for name, column in _CATEGORY_LIST_COLUMNS.items()
        }
        return nodes, build_label_codes(spark, labels)

    def _load(self, entry: Row) -> RentModel:
        nodes, codes = self._nodes_and_codes(entry)
        nodes_by_tree = defaultdict(dict)
        for node in collect_at_most(nodes, MAX_MODEL_NODES, "nodes in one model"):
            nodes_by_tree[node["tree_no"]][node["node_no"]] = node
        ensemble = [
            trees.from_nodes(nodes_by_tree[tree_no])
            for tree_no in sorted(nodes_by_tree)
        ]
        return RentModel(
            entry.base_score, codes, ensemble, entry.model_version, entry.run_id
        )


def _make_pin_record(version: int, run_id: str, pinned_at: datetime) -> dict[str, Any]:
    return {
        "model_version": version,
        "run_id": run_id,
        "pinned_at": pinned_at.isoformat(),
    }
