"""Streaming queries that replay a full source table in chunks, restarting after each chunk."""

from pyspark.sql import DataFrame, SparkSession

from fairrent.model.fitting import build_feature_table
from fairrent.queries.context import create_scratch_workspace
from fairrent.streaming.base import FileStream
from fairrent.streaming.deal_alerts import DealAlerts
from fairrent.streaming.incremental import IncrementalRun
from fairrent.streaming.monitors import JobCounters, PriceDrift, QualityMonitor
from fairrent.streaming.page_ingest import PageIngest
from fairrent.streaming.replay import replay


def _create_stream(
    kind: type[FileStream], spark: SparkSession, data_dir: str
) -> FileStream:
    workspace = create_scratch_workspace(spark, data_dir)
    return kind(workspace, f"{workspace.folder}/landing")


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, monitor and accumulate listings as they arrive; return the final training set."""
    stream = _create_stream(IncrementalRun, spark, data_dir)
    training_set = replay(stream)
    return build_feature_table(
        training_set, stream.workspace.stations, "id", "batch_date", "ingest_seq"
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed pages as they arrive, emitting each pull's listings once the pull is complete."""
    listings = replay(_create_stream(PageIngest, spark, data_dir))
    return listings.select("pull_id", "page_no", "pos", "batch_date", "id", "price")


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for good deals, deduplicated by listing id and price."""
    return replay(_create_stream(DealAlerts, spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each batch's row count, share of missing values and alert state as rows arrive."""
    return replay(_create_stream(QualityMonitor, spark, data_dir))


def stream_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each batch's rent drift incrementally, including late-arriving rows."""
    return replay(_create_stream(PriceDrift, spark, data_dir))


def stream_job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job starts, successes and failures per day, ignoring duplicate events."""
    return replay(_create_stream(JobCounters, spark, data_dir))
