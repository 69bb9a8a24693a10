"""Alert rules and severity bands. Comparisons are strict, and missing values never trigger."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.functions.numbers import finite


class Rule(NamedTuple):
    """Reports ``issue`` when column ``measure`` is above the threshold (below if not ``above``)."""

    issue: str
    measure: str
    threshold: float
    above: bool = True


class SeverityBand(NamedTuple):
    """The 'warning' and 'critical' thresholds for the column ``measure``."""

    measure: str
    warning: float
    critical: float
    above: bool = True


# Default alert messages and thresholds.
JOB_FAILURE = "Pipeline Failure Alert"
HIGH_MISSING = Rule("High missing values", "missing_share", 0.2)
LOW_VOLUME = Rule("Low data volume", "total_rows", 50, above=False)
HIGH_RMSE = Rule("High RMSE detected", "rmse", 500)
QUALITY_RULES = (HIGH_MISSING, LOW_VOLUME)
PERFORMANCE_RULES = (HIGH_RMSE,)
DRIFT_RULES = (
    Rule("Significant data drift detected", "num_drifted_columns", 3),
    Rule("High prediction drift detected", "prediction_drift", 0.5),
)
MONITORING_RULES = (*DRIFT_RULES, HIGH_RMSE._replace(measure="prediction_rmse"))

# Default warning and critical thresholds.
SEVERITY_BANDS = (
    SeverityBand("prediction_drift", 0.2, 0.5),
    SeverityBand("num_drifted_columns", 2, 5),
    SeverityBand("share_missing_values", 0.1, 0.2),
    SeverityBand("prediction_mae", 150, 250),
    SeverityBand("data_points", 100, 50, above=False),
)


def _breaches_threshold(measure: str, threshold: float, above: bool) -> Column:
    return finite(measure) > threshold if above else finite(measure) < threshold


def violates_rule(rule: Rule) -> Column:
    """Return a boolean column indicating whether a row violates the rule."""
    return _breaches_threshold(rule.measure, rule.threshold, rule.above)


def fired(rules: Sequence[Rule]) -> Column:
    """Return an array of (issue, value, threshold) structs for the rules a row violates."""

    def build_alert(rule: Rule) -> Column:
        details = F.struct(
            F.lit(rule.issue).alias("issue"),
            F.col(rule.measure).cast("double").alias("value"),
            F.lit(float(rule.threshold)).alias("threshold"),
        )
        return F.when(violates_rule(rule), details)

    return F.array_compact(F.array(*map(build_alert, rules)))


def generate_alerts(
    df: DataFrame, rules: Sequence[Rule], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns``, issue, value and threshold for each input row and violated rule."""
    return df.select(*id_columns, F.inline(fired(rules)))


def assign_severity(
    df: DataFrame,
    id_columns: Sequence[str],
    bands: Sequence[SeverityBand] = SEVERITY_BANDS,
) -> DataFrame:
    """Return ``id_columns``, metric, value and severity for each input row and severity band."""

    def build_severity_struct(band: SeverityBand) -> Column:
        value = finite(band.measure).cast("double")
        severity = (
            F.when(
                _breaches_threshold(band.measure, band.critical, band.above), "critical"
            )
            .when(
                _breaches_threshold(band.measure, band.warning, band.above), "warning"
            )
            .when(value.isNotNull(), "ok")
        )
        return F.struct(value.alias("value"), severity.alias("severity")).alias(
            band.measure
        )

    long_df = df.unpivot(
        list(id_columns),
        [build_severity_struct(band) for band in bands],
        "metric",
        "graded",
    )
    return long_df.select(*id_columns, "metric", "graded.*")
