"""Rent prediction, deal and daily report queries based on the live model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.model.evaluation import compare_versions
from fairrent.model.fitting import priced
from fairrent.operators import deals
from fairrent.operators.rows import keep_last, with_overall_group
from fairrent.operators.summaries import describe
from fairrent.plans.recording import with_run_stamp
from fairrent.queries.context import (
    PER_DAY,
    literal_column,
    create_scratch_workspace,
    scored_listings,
)
from fairrent.runtime import materialize, run_concurrently
from fairrent.schema import ACTIVE, MODEL_COLUMNS, NO_STATION

_PRICES = ("price", "price_preds", "price_diff")


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent for every listing and compute its residual (asking minus predicted)."""
    workspace = create_scratch_workspace(spark, data_dir)
    scorer = workspace.live_scorer()
    version = literal_column("model_version", scorer.model.version, "bigint")
    scored = scorer(workspace.tables["listings"])
    return scored.select("ingest_seq", "batch_date", "id", "station", version, *_PRICES)


def price_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking minus predicted rent, in dollars and relative to the prediction."""
    relative_diff = F.try_divide("price_diff", "price_preds").alias("relative_diff")
    return scored_listings(spark, data_dir).select(
        "ingest_seq", *_PRICES, relative_diff
    )


def good_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced more than $100 below or above their predicted rent."""
    mispriced = deals.filter_mispriced(scored_listings(spark, data_dir))
    return mispriced.select(
        "ingest_seq", "batch_date", "direction", "id", "station", *_PRICES
    )


def custom_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good deals near a station with two or more bedrooms, built in 2000 or later."""
    condition = F.expr("bedrooms >= 2 AND year_built >= 2000") & (
        F.col("station") != NO_STATION
    )
    matches = deals.filter_matching_deals(scored_listings(spark, data_dir), condition)
    return matches.select(
        "ingest_seq", *PER_DAY, "id", "station", "bedrooms", "year_built", *_PRICES
    )


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most underpriced and ten most overpriced listings per day."""
    top = deals.get_top_mispriced(scored_listings(spark, data_dir), PER_DAY)
    return top.select(
        *PER_DAY, "direction", "deal_rank", "ingest_seq", "id", "station", *_PRICES
    )


def ranked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings in each daily batch from most underpriced to most overpriced."""
    scored = scored_listings(spark, data_dir).select(
        "ingest_seq", "batch_date", "id", *_PRICES
    )
    ranked = deals.rank_by_value(materialize(scored), PER_DAY)
    return ranked.select("ingest_seq", "batch_date", "deal_rank", "id", *_PRICES)


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row count, mean predicted and asking rent, residual stddev and deal count."""
    return (
        scored_listings(spark, data_dir)
        .groupBy(*PER_DAY)
        .agg(*deals.scoring_aggregates())
    )


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's error metrics per day, plus an overall row with a null date."""
    return deals.compute_prediction_errors(
        with_overall_group(scored_listings(spark, data_dir)), PER_DAY
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary sheet of each daily report, with values formatted as strings."""
    return deals.build_report_summary(scored_listings(spark, data_dir), PER_DAY)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each day's predictions, for monitoring without asking rents."""
    return describe(scored_listings(spark, data_dir), "price_preds", PER_DAY)


def deals_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deals by station for listings whose latest record is active and has a price."""
    workspace = create_scratch_workspace(spark, data_dir)
    listings = workspace.tables["listings"].select(
        *MODEL_COLUMNS, "status", "batch_date", "ingest_seq"
    )
    active_listings = priced(keep_last(listings)).where(F.col("status") == ACTIVE)
    return deals.summarize_deals_by_station(workspace.live_scorer()(active_listings))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model's errors and deals with the live model's across all listings."""
    workspace = create_scratch_workspace(spark, data_dir)
    scorer, models = run_concurrently(
        spark, workspace.live_scorer, workspace.registry.all_models
    )
    return compare_versions(
        scorer.stations.tag(workspace.tables["listings"]), models, scorer.model
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each scored batch under its run stamp, export it as CSV and read the export back."""
    workspace = create_scratch_workspace(spark, data_dir)
    scored = with_run_stamp(workspace.live_scorer()(workspace.tables["listings"]))
    workspace.predictions.replace(scored, gather=True)
    workspace.exports.replace(workspace.predictions.read())
    exported = workspace.exports.read()
    return exported.select(
        "ingest_seq", "run_stamp", "id", "station", "remarks", *_PRICES
    )
