"""Dashboard queries over the metrics table.

Runs are ordered by ``run_ts``, with the unique ``key`` column as the tiebreaker.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.times import timestamp_ntz_literal
from fairrent.operators.alerts import SEVERITY_BANDS, assign_severity
from fairrent.operators.ordering import RangePartitions, Total, with_row_number
from fairrent.operators.rows import union_by_name
from fairrent.schema import METRIC_COLUMNS

DEFAULT_RANGE = timedelta(days=7)
RECENT_RANGE = timedelta(days=30)
RECENT_VIEW = "recent_runs"
GAUGES = ("share_missing_values", "prediction_drift")


class Panel(NamedTuple):
    """The measures plotted by a time-series panel and a SQL predicate that filters its runs."""

    measures: Sequence[str]
    shows: str = "true"


PANELS = {
    "drift": Panel(["prediction_drift", "target_drift"]),
    "drifted_columns": Panel(["num_drifted_columns"]),
    "price": Panel(["avg_predicted_price", "avg_actual_price"]),
    "deals": Panel(["good_deals_count"]),
    # An MAE of 0 means the error metrics were not computed.
    "error": Panel(["prediction_mae", "prediction_rmse"], shows="prediction_mae > 0"),
    "volume": Panel(["data_points"]),
}
_DEAL_CATEGORIES = """stack(
    2, 'Good Deals', good_deals_count, 'Regular Listings', data_points - good_deals_count)"""


def _filter_time_range(
    metrics_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return metrics_df.where(
        F.col("run_ts").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def get_panel_series(
    metrics_df: DataFrame,
    panel: str,
    start: datetime,
    end: datetime,
    key: str = "metric_id",
) -> DataFrame:
    """Return a panel's measures for runs from ``start`` to ``end`` inclusive, oldest first."""
    measures, predicate = PANELS[panel]
    runs_df = _filter_time_range(metrics_df, start, end).where(predicate)
    return runs_df.select(key, "run_ts", *measures).orderBy("run_ts", key)


def get_all_series(
    metrics_df: DataFrame, start: datetime, end: datetime, key: str = "metric_id"
) -> DataFrame:
    """Return all panel series in long format, each numbered by ``point_no``, using one sort."""
    predicates = dict.fromkeys(panel.shows for panel in PANELS.values())
    counters = {
        predicate: f"shown_{index}" for index, predicate in enumerate(predicates)
    }
    runs_df = _filter_time_range(metrics_df, start, end).select(
        key, "run_ts", *METRIC_COLUMNS
    )
    numbered_df = RangePartitions(runs_df, ["run_ts", key]).running_totals(
        {
            counter: Total(f"if({predicate}, 1, 0)")
            for predicate, counter in counters.items()
        }
    )
    stack_rows = [
        f"'{name}', '{measure}', if({predicate}, {counters[predicate]}_upto, null), double({measure})"
        for name, (measures, predicate) in PANELS.items()
        for measure in measures
    ]
    long_df = numbered_df.selectExpr(
        key,
        "run_ts",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (panel, series, point_no, value)",
    )
    filtered_df = long_df.where("point_no IS NOT NULL")
    return filtered_df.select("panel", "series", "point_no", key, "run_ts", "value")


def get_latest_runs(
    metrics_df: DataFrame, limit: int = 1, key: str = "metric_id"
) -> DataFrame:
    """Return the latest ``limit`` runs. Spark takes the top N per task, avoiding a full sort."""
    return metrics_df.orderBy(F.desc("run_ts"), F.desc(key)).limit(limit)


def get_gauge(metrics_df: DataFrame, measure: str, key: str = "metric_id") -> DataFrame:
    """Return the latest run's value and severity for a measure, which must have a severity band."""
    bands = {band.measure: band for band in SEVERITY_BANDS}
    severity_df = assign_severity(
        get_latest_runs(metrics_df, key=key), [key, "run_ts"], [bands[measure]]
    )
    return severity_df.select(key, "metric", "run_ts", "value", "severity")


def get_deal_breakdown(metrics_df: DataFrame, key: str = "metric_id") -> DataFrame:
    """Return the latest run's good deal and regular listing counts as (category, value) rows."""
    return get_latest_runs(metrics_df, key=key).selectExpr(
        f"{_DEAL_CATEGORIES} AS (category, value)", key
    )


def get_latest_runs_with_total(
    metrics_df: DataFrame, limit: int = 10, key: str = "metric_id"
) -> DataFrame:
    """Return the latest runs, ranked by ``recency``, with the table row count as ``total_runs``."""
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("run_ts", key, *METRIC_COLUMNS)), asc=False
    )
    numbered_df = get_latest_runs(metrics_df, limit, key).select(
        F.posexplode(sorted_runs).alias("place", "run")
    )
    return numbered_df.select(
        F.expr("bigint(place + 1) AS recency"),
        *(f"run.{name}" for name in (key, "run_ts", *METRIC_COLUMNS)),
        metrics_df.agg(F.count("*")).scalar().alias("total_runs"),
    )


def recent(
    metrics_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = RECENT_RANGE,
    key: str = "metric_id",
) -> DataFrame:
    """Return runs at or after ``as_of - lookback``, with a ``recency`` rank (1 is the latest)."""
    runs_df = metrics_df.where(
        F.col("run_ts") >= timestamp_ntz_literal(as_of - lookback)
    )
    numbered_df = with_row_number(runs_df, "recency", [F.desc("run_ts"), F.desc(key)])
    return numbered_df.select("recency", *metrics_df.columns)


def create_recent_view(
    spark: SparkSession,
    table: str,
    as_of: datetime | None = None,
    view_name: str = RECENT_VIEW,
) -> None:
    """Create a temp view of the runs in ``table`` since 30 days before ``as_of`` (default: now).

    The view stores only its SQL text, so every query reads the current state of the table.
    """
    as_of_sql = (
        f"TIMESTAMP_NTZ '{as_of}'"
        if as_of
        else "convert_timezone('UTC', localtimestamp())"
    )
    query = f"SELECT * FROM {table} WHERE run_ts >= {as_of_sql} - INTERVAL {RECENT_RANGE.days} DAYS"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")


def build_dashboard(
    metrics_df: DataFrame, recent_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build all panels from a stored metrics table as (panel, series, run_id, run_ts, value).

    The six time-series panels cover ``start`` to ``end``, and 'recent' shows ``recent_df``. Gauges
    and breakdown show the latest run; on ties, locally recorded runs outrank imported ones.
    """

    def build_panel(name: str, runs_df: DataFrame, stack_expr: str) -> DataFrame:
        return runs_df.selectExpr(
            f"{stack_expr} AS (series, value)", "run_id", "run_ts"
        ).selectExpr(
            f"'{name}' AS panel", "series", "run_id", "run_ts", "double(value) AS value"
        )

    def build_stack_expr(measures: Sequence[str]) -> str:
        pairs = (f"'{name}', double({name})" for name in measures)
        return f"stack({len(measures)}, {', '.join(pairs)})"

    in_range_df = _filter_time_range(metrics_df, start, end)
    keyed_df = metrics_df.withColumn(
        "place", F.struct(F.isnull("metric_id"), "metric_id", "run_id")
    )
    latest_df = get_latest_runs(keyed_df, key="place")
    return union_by_name(
        *(
            build_panel(name, in_range_df.where(p.shows), build_stack_expr(p.measures))
            for name, p in PANELS.items()
        ),
        build_panel("gauges", latest_df, build_stack_expr(GAUGES)),
        build_panel("breakdown", latest_df, _DEAL_CATEGORIES),
        build_panel("recent", recent_df, build_stack_expr(METRIC_COLUMNS)),
    )
