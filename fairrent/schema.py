"""Column names and declared schemas shared by the whole library."""

from collections.abc import Mapping

BASE_TYPES = {
    "id": "string",
    "city": "string",
    "zip_code": "string",
    "latitude": "double",
    "longitude": "double",
    "property_type": "string",
    "bedrooms": "double",
    "bathrooms": "double",
    "year_built": "double",
    "lot_size": "double",
    "price": "double",
    "status": "string",
}
LISTING_TYPES = {**BASE_TYPES, "listing_office": "string", "remarks": "string"}
BASE_COLUMNS = tuple(BASE_TYPES)
LISTING_COLUMNS = tuple(LISTING_TYPES)
NUMERIC_COLUMNS = tuple(name for name, dtype in BASE_TYPES.items() if dtype == "double")

# Maps each listing column to its field name in feed pages and CSV loads.
FEED_FIELD_NAMES = {name: name for name in LISTING_COLUMNS} | {
    "zip_code": "zipCode",
    "property_type": "propertyType",
    "year_built": "yearBuilt",
    "lot_size": "lotSize",
    "listing_office": "listingOffice",
}

# Column that stores a listing's undeclared feed fields as a single JSON object.
UNDECLARED = "undeclared"

# Model input features. The order is fixed.
FEATURES = (
    "latitude",
    "longitude",
    "station",
    "property_type",
    "bedrooms",
    "bathrooms",
    "year_built",
    "lot_size",
)
CATEGORICAL_FEATURES = ("property_type", "station")
# Columns required for training. The station is derived from the coordinates.
MODEL_COLUMNS = ("id", *(name for name in FEATURES if name != "station"), "price")
PREDICTION_COLUMNS = ("price_preds", "price_diff")
MONITORED_COLUMNS = (*FEATURES, "price", "price_preds")

# Sort key for rows with the same id; higher values are more recent. Base rows have only row_no.
ARRIVAL_ORDER = ("batch_date", "ingest_seq", "row_no")

ACTIVE = "Active"
NO_STATION = "not close"

METRIC_TYPES = {
    "prediction_drift": "double",
    "num_drifted_columns": "bigint",
    "share_missing_values": "double",
    "target_drift": "double",
    "prediction_mae": "double",
    "prediction_rmse": "double",
    "data_points": "bigint",
    "avg_predicted_price": "double",
    "avg_actual_price": "double",
    "price_diff_std": "double",
    "good_deals_count": "bigint",
}
METRIC_COLUMNS = tuple(METRIC_TYPES)

TABLE_TYPES = {
    "listings": {"ingest_seq": "bigint", "batch_date": "date", **LISTING_TYPES},
    "listing_pages": {
        "pull_id": "bigint",
        "page_no": "int",
        "batch_date": "date",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "training_base": {"row_no": "bigint", **BASE_TYPES},
    "drift_baseline": {"row_no": "bigint", **BASE_TYPES},
    "csv_loads": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "stations": {
        "station": "string",
        "priority": "bigint",
        "lat": "double",
        "lon": "double",
    },
    "model_versions": {
        "model_version": "bigint",
        "run_id": "string",
        "published_at": "timestamp_ntz",
        "training_completed": "boolean",
        "pinned": "boolean",
        "base_score": "double",
        "property_types": "array<string>",
        "station_names": "array<string>",
    },
    "model_nodes": {
        "model_version": "bigint",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "amount": "double",
        "missing_left": "boolean",
    },
    "run_metrics": {
        "metric_id": "bigint",
        "run_ts": "timestamp_ntz",
        **METRIC_TYPES,
        "created_at": "timestamp_ntz",
    },
    "job_events": {
        "event_id": "bigint",
        "attempt_id": "bigint",
        "job_type": "string",
        "kind": "string",
        "logged_at": "timestamp_ntz",
        "payload": "string",
    },
    "tuning_trials": {
        "trial_id": "bigint",
        "search_id": "bigint",
        "started_at": "timestamp_ntz",
        "learning_rate": "double",
        "max_depth": "int",
        "min_child_weight": "double",
        "reg_alpha": "double",
        "reg_lambda": "double",
        "rmse": "double",
        "mse": "double",
    },
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
