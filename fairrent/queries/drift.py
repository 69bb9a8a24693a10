"""Queries for daily batch drift against a baseline, and derived monitoring metrics and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.model.fitting import priced
from fairrent.operators import drift
from fairrent.operators.diagnostics import monitoring_report
from fairrent.operators.distances import union_with_baseline
from fairrent.operators.history import batch_dates, split_latest
from fairrent.operators.monitoring import metrics_rows, monitor_batches
from fairrent.operators.rows import union_by_name
from fairrent.operators.sketches import estimate_ks
from fairrent.operators.summaries import QUARTILES
from fairrent.plans.recording import record_monitoring, record_predictions
from fairrent.queries.context import PER_DAY, create_scratch_workspace
from fairrent.schema import (
    ACTIVE,
    BASE_COLUMNS,
    CATEGORICAL_FEATURES,
    METRIC_COLUMNS,
    MONITORED_COLUMNS,
    NO_STATION,
    NUMERIC_COLUMNS,
)
from fairrent.sources.workspace import DRIFT_REPORT_TYPES, Workspace


def _load_comparison_rows(
    workspace: Workspace, baseline_table: str = "drift_baseline"
) -> DataFrame:
    return union_with_baseline(
        workspace.tables[baseline_table], workspace.tables["listings"], PER_DAY
    )


def _tagged_comparison_rows(
    workspace: Workspace, baseline_table: str = "drift_baseline"
) -> DataFrame:
    return workspace.stations.tag(_load_comparison_rows(workspace, baseline_table))


def _scored_comparison_rows(workspace: Workspace) -> DataFrame:
    return workspace.live_scorer()(_load_comparison_rows(workspace))


def align_for_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scored baseline and batches on their shared columns and fill missing values."""
    workspace = create_scratch_workspace(spark, data_dir)
    comparison_df = union_with_baseline(
        workspace.tables["drift_baseline"].withColumnRenamed("row_no", "seq_no"),
        workspace.tables["listings"].withColumnRenamed("ingest_seq", "seq_no"),
        PER_DAY,
    )
    columns = (*BASE_COLUMNS, "station", "price_preds")
    return drift.fill_missing_values(
        workspace.live_scorer()(comparison_df), columns
    ).selectExpr(
        "if(is_baseline, 'baseline', 'current') AS side",
        "seq_no",
        "batch_date",
        *columns
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each batch's numeric columns against the drift baseline."""
    return drift.kolmogorov_smirnov(
        _load_comparison_rows(create_scratch_workspace(spark, data_dir)),
        NUMERIC_COLUMNS,
        PER_DAY,
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each batch's property types and stations against the baseline."""
    return drift.chi_square(
        _tagged_comparison_rows(create_scratch_workspace(spark, data_dir)),
        CATEGORICAL_FEATURES,
        PER_DAY,
    )


def drift_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test on each batch's proportions of active listings and listings near a station."""
    indicators = {
        "active": F.col("status") == ACTIVE,
        "near_station": F.col("station") != NO_STATION,
    }
    return drift.two_proportion_z(
        _tagged_comparison_rows(create_scratch_workspace(spark, data_dir)),
        indicators,
        PER_DAY,
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance of each batch's numeric columns from the full base set."""
    comparison_df = _load_comparison_rows(
        create_scratch_workspace(spark, data_dir), "training_base"
    )
    distances = drift.wasserstein(comparison_df, NUMERIC_COLUMNS, PER_DAY)
    return distances.select(*PER_DAY, "column_name", "distance", "score", "drifted")


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jensen-Shannon drift of each batch's categorical features from the full base set."""
    comparison_df = _tagged_comparison_rows(
        create_scratch_workspace(spark, data_dir), "training_base"
    )
    return drift.jensen_shannon(comparison_df, CATEGORICAL_FEATURES, PER_DAY)


def approx_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's Kolmogorov-Smirnov statistic against the full base set."""
    comparison_df = _load_comparison_rows(
        create_scratch_workspace(spark, data_dir), "training_base"
    )
    return estimate_ks(comparison_df, NUMERIC_COLUMNS, PER_DAY)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each monitored column's drift from both baselines, selecting the test automatically."""
    workspace = create_scratch_workspace(spark, data_dir)
    table_names = ("drift_baseline", "training_base")
    baselines = union_by_name(
        *(
            workspace.tables[name].withColumn("baseline", F.lit(name))
            for name in table_names
        )
    )
    current_df = workspace.tables["listings"].withColumn("baseline", F.lit(""))
    comparison_df = workspace.live_scorer()(
        union_with_baseline(baselines, current_df, PER_DAY)
    )
    return drift.score_columns(
        comparison_df, MONITORED_COLUMNS, PER_DAY, "auto", baselines=table_names
    )


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's drifted columns and flag batches where at least half have drifted."""
    comparison_df = _scored_comparison_rows(create_scratch_workspace(spark, data_dir))
    scores = drift.score_columns(comparison_df, MONITORED_COLUMNS, PER_DAY)
    return scores.groupBy(*PER_DAY).agg(*drift.dataset_drift_aggregates())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's metrics: drift, missing value rate, errors, volume, rents and deals."""
    monitoring_df = monitor_batches(
        _scored_comparison_rows(create_scratch_workspace(spark, data_dir))
    )
    return metrics_rows(monitoring_df).drop("run_id")


def monitor_without_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and monitor every batch without the ``price`` column, and return the stored results."""
    workspace = create_scratch_workspace(spark, data_dir)
    scorer = workspace.live_scorer()
    batches = workspace.tables["listings"].drop("price")
    scored_df = record_predictions(workspace, scorer, batches, batch_dates(batches))
    record_monitoring(workspace, scorer(workspace.baseline()), scored_df)

    stat_columns = (
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        "distinct_count",
        "mode_value",
    )
    metrics = workspace.metrics.read().selectExpr(
        "date(run_ts) AS batch_date", *METRIC_COLUMNS
    )
    summaries = workspace.drift_reports.read().select(*PER_DAY, "prediction_summary.*")
    return metrics.join(summaries.select(*PER_DAY, *stat_columns), "batch_date")


def drift_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wasserstein drift of each station's rents in the latest week from the base set."""
    workspace = create_scratch_workspace(spark, data_dir)
    _, latest_week = split_latest(workspace.tables["listings"], days=7)
    comparison_df = workspace.stations.tag(
        priced(union_with_baseline(workspace.tables["training_base"], latest_week))
    )
    distances = drift.wasserstein(comparison_df, ["price"], within=["station"])
    return distances.where("n_baseline > 0").drop("column_name", "distance")


def write_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's drift report as one nested JSON document, and read the reports back."""
    workspace = create_scratch_workspace(spark, data_dir)
    monitoring_df = monitor_batches(_scored_comparison_rows(workspace))
    workspace.drift_reports.replace(monitoring_df.select(*DRIFT_REPORT_TYPES))
    reports = workspace.drift_reports.read()
    return reports.select(
        *PER_DAY, F.inline("columns"), "num_drifted_columns", "dataset_drift"
    )


def full_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's drift, missing value and regression diagnostics, and read them back."""
    workspace = create_scratch_workspace(spark, data_dir)
    workspace.monitoring_reports.replace(
        monitoring_report(_scored_comparison_rows(workspace)), gather=True
    )
    return workspace.monitoring_reports.read()
