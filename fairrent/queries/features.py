"""Queries for radius search, station assignment and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from fairrent.model.fitting import build_feature_table
from fairrent.operators import encoding, history, search
from fairrent.operators.rows import null_non_finite
from fairrent.operators.stations import StationIndex
from fairrent.runtime import broadcast_if_small
from fairrent.schema import MODEL_COLUMNS
from fairrent.sources.tables import TableReader


def search_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active listings within 12 miles of the search centre."""
    nearby_df = null_non_finite(
        search.within_radius(TableReader(spark, data_dir).raw("listings"))
    )
    return nearby_df.select("ingest_seq", "batch_date", "id", "price", "distance_miles")


def search_around_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the active listings within one mile of each station."""
    tables = TableReader(spark, data_dir)
    return search.supply_around_stations(tables.raw("listings"), tables["stations"])


def assign_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the first station whose bounding box contains it."""
    tables = TableReader(spark, data_dir)
    tagged_df = StationIndex(tables["stations"]).tag(tables["listings"])
    return tagged_df.select("ingest_seq", "id", "station")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight features and the target for each id in the accumulated training set."""
    tables = TableReader(spark, data_dir)
    accumulated_df = history.accumulated(
        tables["training_base"], tables["listings"], MODEL_COLUMNS
    )
    return build_feature_table(accumulated_df, StationIndex(tables["stations"]), "id")


def fit_label_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit label codes for the property types and stations in the base training set."""
    tables = TableReader(spark, data_dir)
    return encoding.fit_label_codes(
        StationIndex(tables["stations"]).tag(tables["training_base"])
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode listings with codes fitted on the base training set; unseen labels map to 0."""
    tables = TableReader(spark, data_dir)
    station_index = StationIndex(tables["stations"])
    codes_df = encoding.fit_label_codes(station_index.tag(tables["training_base"]))
    labels_df = station_index.tag(tables["listings"]).select(
        "ingest_seq", "property_type", "station"
    )
    return encoding.encode_labels(labels_df, broadcast_if_small(codes_df))


def station_rent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week trend in median asking rent for each station."""
    tables = TableReader(spark, data_dir)
    return history.rent_trends(tables["listings"], StationIndex(tables["stations"]))
