"""Queries that build the training set and track its changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.operators import history, sketches
from fairrent.operators.events import TRAINING_JOB
from fairrent.operators.rows import keep_last, union_by_name, union_distinct_rows
from fairrent.operators.sampling import held_out
from fairrent.plans import retention, training
from fairrent.plans.recording import record_quality
from fairrent.queries.context import literal_column, create_scratch_workspace
from fairrent.runtime import materialize
from fairrent.schema import BASE_COLUMNS, LISTING_COLUMNS
from fairrent.sources.registry import new_run_id
from fairrent.sources.tables import TableReader

EXPIRY_DAY = date(2026, 4, 1)

_SET_COLUMNS = (*LISTING_COLUMNS, "batch_date", "ingest_seq")


def _accumulated_ids(tables: TableReader) -> DataFrame:
    return union_distinct_rows([tables["training_base"], tables["listings"]], ["id"])


def accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier batches, then the latest, into a stored training set and read it back."""
    workspace = create_scratch_workspace(spark, data_dir)
    for batches in history.split_latest(workspace.tables["listings"], days=1):
        workspace.training_set.upsert(batches)
    return workspace.training_set.read().select(*_SET_COLUMNS)


def reset_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accumulated set, reset it to the base set and return before and after statistics."""
    workspace = create_scratch_workspace(spark, data_dir)
    workspace.adopt_history()
    rows_before = workspace.training_set.read().count()
    workspace.training_set.reset()
    return workspace.training_set.read().select(
        literal_column("rows_before", rows_before, "bigint"),
        F.expr("count(*) AS rows_after"),
        F.expr("count(DISTINCT struct(id)) AS ids_after"),
        F.expr("avg(price) AS avg_price_after"),
    )


def expire_training_rows(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXPIRY_DAY,
    months: int = retention.RETENTION_MONTHS,
) -> DataFrame:
    """Delete training rows not seen within the retention period (default one year); return the rest."""
    workspace = create_scratch_workspace(spark, data_dir)
    rows_removed = retention.expire_training_rows(workspace, as_of, months)
    retained = workspace.training_set.read()
    return retained.select(
        *_SET_COLUMNS, literal_column("rows_removed", rows_removed, "bigint")
    )


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first available training source, record its quality and add a ``data_source`` column."""
    workspace = create_scratch_workspace(spark, data_dir)
    with workspace.job_log.attempt(TRAINING_JOB) as attempt:
        source_name, source_df = training.load_training_data(workspace)
        training_df = materialize(source_df)
        record_quality(
            workspace,
            attempt,
            new_run_id(),
            f"training_data_{source_name}",
            training_df,
        )
    return training_df.select(
        *BASE_COLUMNS, "row_no", literal_column("data_source", source_name, "string")
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings across all batches, keeping the latest record for each id."""
    return keep_last(TableReader(spark, data_dir)["listings"]).select(*_SET_COLUMNS)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base set and all batches by column name, tagging each row with its origin."""
    tables = TableReader(spark, data_dir)
    daily = tables["listings"].selectExpr(
        "'daily' AS origin", "ingest_seq AS seq_no", "batch_date", *LISTING_COLUMNS
    )
    base = tables["training_base"].selectExpr(
        "'base' AS origin", "row_no AS seq_no", *BASE_COLUMNS
    )
    return union_by_name(daily, base)


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV loads with the base set and drop exact duplicates."""
    return training.merge_base_and_csv_loads(create_scratch_workspace(spark, data_dir))


def accumulation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, duplicates removed and final row count for each daily upsert."""
    tables = TableReader(spark, data_dir)
    return history.upsert_statistics(tables["training_base"], tables["listings"])


def growth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of the accumulated set relative to the base set."""
    tables = TableReader(spark, data_dir)
    return history.growth(tables["training_base"], _accumulated_ids(tables))


def approx_training_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training set size after each day from stored sketches, adding the latest day last."""
    workspace = create_scratch_workspace(spark, data_dir)
    earlier_batches, latest_batch = history.split_latest(
        workspace.tables["listings"], days=1
    )
    workspace.id_summaries.add(
        union_by_name(earlier_batches, workspace.tables["training_base"])
    )
    workspace.id_summaries.add(latest_batch)
    return sketches.estimate_growth(workspace.id_summaries.read())


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings inserted or updated by each daily upsert, with old and new rent."""
    tables = TableReader(spark, data_dir)
    return history.change_log(tables["training_base"], tables["listings"])


def weekly_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training set as of each Sunday's retraining."""
    tables = TableReader(spark, data_dir)
    return history.weekly_set_summaries(tables["training_base"], tables["listings"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id in the accumulated set, flagging a deterministic 20% holdout as ``is_test``."""
    return _accumulated_ids(TableReader(spark, data_dir)).withColumn(
        "is_test", held_out()
    )


def baseline_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a 1,000-row drift baseline from the base set, tag it with stations and store it."""
    return create_scratch_workspace(spark, data_dir).drawn_baseline()
