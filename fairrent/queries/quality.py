"""Data quality queries for the daily batches and the training data."""

from pyspark.sql import DataFrame, SparkSession

from fairrent.operators import alerts, history, quality, sketches
from fairrent.operators.rows import with_overall_group
from fairrent.queries.context import PER_DAY
from fairrent.runtime import materialize, run_concurrently
from fairrent.schema import BASE_COLUMNS, LISTING_COLUMNS
from fairrent.sources.tables import TableReader


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and share of missing values for each batch."""
    listings = TableReader(spark, data_dir)["listings"]
    return listings.groupBy(*PER_DAY).agg(
        *quality.missing_value_aggregates(LISTING_COLUMNS)
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows within each batch."""
    return quality.count_duplicates(
        TableReader(spark, data_dir)["listings"], LISTING_COLUMNS, PER_DAY
    )


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rent statistics per batch, plus an overall row with a null date."""
    listings = with_overall_group(TableReader(spark, data_dir)["listings"])
    return quality.price_statistics(listings, PER_DAY)


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct location count and coordinate ranges for each batch."""
    return quality.location_statistics(
        TableReader(spark, data_dir)["listings"], PER_DAY
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of the base set, the accumulated set and the latest batch."""
    tables = TableReader(spark, data_dir)
    base = tables["training_base"]
    listings = tables["listings"]
    accumulated, (_, latest_batch) = run_concurrently(
        spark,
        lambda: materialize(history.accumulated(base, listings)),
        lambda: history.split_latest(listings, days=1),
    )
    return quality.profile_datasets(
        {
            "base": base.select(*BASE_COLUMNS),
            "accumulated": accumulated,
            "latest_batch": latest_batch.select(*LISTING_COLUMNS),
        }
    )


def dataset_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's missing values per column with the drift baseline."""
    tables = TableReader(spark, data_dir)
    baseline = tables["drift_baseline"]
    listings = tables["listings"]
    return quality.compare_missing_to_baseline(
        baseline, listings, BASE_COLUMNS, PER_DAY
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for batches with too many missing values or too few rows."""
    return alerts.generate_alerts(
        missing_share(spark, data_dir), alerts.QUALITY_RULES, PER_DAY
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rent quartiles per batch and overall (null date)."""
    listings = with_overall_group(TableReader(spark, data_dir)["listings"])
    return sketches.estimate_quartiles(listings, "price", PER_DAY)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and location counts per batch and overall (null date)."""
    return sketches.estimate_distinct(TableReader(spark, data_dir)["listings"])
