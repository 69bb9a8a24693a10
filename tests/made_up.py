"""Small synthetic test tables that are deliberately dirtier than real data."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fairrent.runtime import create_local_df
from fairrent.schema import FEED_FIELD_NAMES, METRIC_TYPES, TABLE_TYPES

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 1, 12)

EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\nor\rthree",
    "  padded  ",
    "#1 \U0001f686 南向き",
    '"',
    "\n",
    "null",
    "long, " * 4000,
]
STATIONS = [
    {"station": "willow", "priority": 1, "lat": 40.83, "lon": -74.40},
    {"station": "aspen", "priority": 7, "lat": 40.835, "lon": -74.405},
    {"station": "Élan's", "priority": 3, "lat": 40.87, "lon": -74.36},
    {"station": "unvisited", "priority": 2, "lat": -33.0, "lon": 151.0},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset):
    return MONDAY + timedelta(offset)


def listing(seq, on=0, **overrides):
    """Build a valid listing row and apply ``overrides``. It also fits the base table schemas."""
    return {
        "ingest_seq": seq,
        "row_no": seq,
        "batch_date": day(on),
        "id": f"home-{seq}",
        "city": "Elmford",
        "zip_code": "00417",
        "latitude": 40.83,
        "longitude": -74.40,
        "property_type": "Condo",
        "bedrooms": 2.0,
        "bathrooms": 1.0,
        "year_built": 1990.0,
        "lot_size": 900.0,
        "price": 2000.0,
        "status": "Active",
        "listing_office": '{"name":"Elm"}',
        "remarks": "Bright.",
    } | overrides


def make_page(pull_id, page_no, body, on=0):
    """Build a raw feed page. ``body`` is a string, None or a list to serialize as JSON."""
    return {
        "pull_id": pull_id,
        "page_no": page_no,
        "batch_date": day(on),
        "fetched_at": NOON
        + timedelta(days=on, seconds=pull_id * 7919 % 97 - page_no * 31),
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def to_feed_record(row):
    return {
        key: row[name]
        for name, key in FEED_FIELD_NAMES.items()
        if not isinstance(row[name], float) or abs(row[name]) < inf
    }


def make_event(
    event_id, kind, payload=None, attempt_id=1, job_type="training", minute=0
):
    return {
        "event_id": event_id,
        "attempt_id": attempt_id,
        "job_type": job_type,
        "kind": kind,
        "logged_at": NOON + timedelta(minutes=minute),
        "payload": payload,
    }


def model_version(version, pinned=False, base_score=2000.0):
    return {
        "model_version": version,
        "run_id": f"run/{version}",
        "published_at": NOON,
        "training_completed": None,
        "pinned": pinned,
        "base_score": base_score,
        "property_types": ["Loft", "Condo", "", "Condo", "it's"],
        "station_names": ["retired", "not close", "willow"],
    }


def model_nodes(version):
    """Build three trees that include an unknown feature, a missing node and an unreachable node."""
    nodes = [
        (0, 1, "bedrooms", 2.0, False),
        (0, 2, "property_type", 1.0, True),
        (0, 3, "lot_size", 900.0, True),
        (0, 4, "leaf", -300.25, False),
        (0, 5, "leaf", -100.0, False),
        (0, 6, "leaf", 100.0 * version, False),
        (0, 7, "leaf", 0.0, False),
        (1, 1, "ceiling_height", 3.0, True),
        (1, 2, "station", 1.5, False),
        (1, 3, "leaf", 9999.0, False),
        (1, 4, "leaf", -50.5, False),
        (2, 2, "leaf", 9999.0, False),
    ]
    return [dict(zip(TABLE_TYPES["model_nodes"], (version, *node))) for node in nodes]


def make_table_df(spark, table, rows):
    return create_local_df(spark, rows, TABLE_TYPES[table])


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_TYPES[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_table(Path(folder) / f"{table}.parquet", table, rows)
    return str(folder)


def make_static_tables():
    """Build the stations and model registry tables.

    The active model, version 2, predicts 2000 for the default listing.
    """
    return {
        "stations": STATIONS,
        "model_versions": [
            model_version(1, True),
            model_version(2, True),
            model_version(3),
        ],
        "model_nodes": model_nodes(1) + model_nodes(2),
    }


def make_market_listings(count, first_seq=0, days=(0,), seed=1):
    """Generate listings with unique IDs whose rent depends on their features, including nulls."""
    rng = random.Random(seed)
    rows = []
    for seq in range(first_seq, first_seq + count):
        bedrooms = float(rng.randrange(5))
        year_built = rng.choice([None, 1950.0, 1980.0, 2015.0])
        property_type = rng.choice(["Condo", "Loft", None])
        price = (
            900
            + 500 * bedrooms
            + (400 if year_built is None else 0)
            + 200 * (property_type == "Loft")
        )
        features = {
            "bedrooms": bedrooms,
            "year_built": year_built,
            "property_type": property_type,
        }
        noisy_fields = {
            "latitude": 40.8 + rng.random() / 10,
            "price": price + rng.gauss(0, 30),
        }
        rows.append(listing(seq, rng.choice(days), **features, **noisy_fields))
    return rows


def make_dirty_listings(rng, count, days=(0,)):
    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.15 else value

    def maybe_corrupt_float(value):
        return maybe_corrupt(float(value), nan, inf, -inf, 0.0, -0.0)

    rows = []
    for seq in rng.sample(range(10 * count), count):
        is_hot_key = rng.random() < 1 / 3
        row = listing(
            seq,
            rng.choice(days),
            id=(
                "tower"
                if is_hot_key
                else maybe_corrupt(f"h{rng.randrange(60)}", "", " h1", "H1")
            ),
            city=maybe_corrupt("Elmford", "", " "),
            latitude=(
                40.83
                if is_hot_key
                else maybe_corrupt(
                    maybe_corrupt_float(40.8 + rng.randrange(80) / 1000), 95.0
                )
            ),
            longitude=(
                -74.4
                if is_hot_key
                else maybe_corrupt(
                    maybe_corrupt_float(rng.uniform(-74.42, -74.34)), 285.6
                )
            ),
            property_type=maybe_corrupt(
                rng.choice(["Condo", "Loft"]), "", "0", "it's", "Ａ", "🏠"
            ),
            bedrooms=maybe_corrupt_float(rng.randrange(4)),
            bathrooms=maybe_corrupt_float(1),
            year_built=maybe_corrupt_float(rng.randrange(1996, 2004)),
            lot_size=maybe_corrupt_float(rng.expovariate(0.001)),
            price=maybe_corrupt_float(rng.randrange(1500, 2500, 50)),
            status=maybe_corrupt("Active", "active", "Inactive"),
            remarks=maybe_corrupt("Bright.", "", *EDGE_CASE_TEXTS),
        )
        if rows and rng.random() < 0.1:
            row = rows[-1] | {"ingest_seq": seq, "row_no": seq}
        rows.append(row)
    return rows


def _make_dirty_pages(rng):
    def make_records(count):
        return [
            to_feed_record(row | {"remarks": "ok"})
            for row in make_dirty_listings(rng, count)
        ]

    edge_cases = [
        {},
        {"id": 17, "price": "1850"},
        {"id": True, "price": "call", "bedrooms": [2]},
    ]
    edge_cases.append(
        {"history": {"price": 1}, "floor": 3, "pets": None, "agent": {"name": "Ann"}}
    )
    duplicate_page = make_page(1, 0, make_records(500), on=40)
    return [
        make_page(1, 1, make_records(30) + edge_cases, on=41),
        duplicate_page,
        duplicate_page,
        make_page(1, 2, "<html>", on=41),
        make_page(2, 0, make_records(500), on=41),
        make_page(2, 2, make_records(3), on=41),
        make_page(3, 1, make_records(2), on=40),
        make_page(4, 0, None, on=41),
        make_page(5, 0, [], on=41),
        make_page(6, 0, make_records(501), on=40),
        make_page(7, 0, [{"id": "a"}, None], on=41),
        make_page(8, 0, '{"error": "quota"}', on=41),
        make_page(9, 0, '[{"id": "a"}] trailing', on=41),
        make_page(10, 0, [{"remarks": text} for text in EDGE_CASE_TEXTS], on=41),
    ]


def _make_dirty_loads(rng, base_rows):
    loads = []
    for file_id in range(4):
        header = rng.sample([*FEED_FIELD_NAMES.values(), "views"], 15 - file_id)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\r\n", quoting=file_id % 2)
        writer.writerow(header)
        for row in (rng.sample(base_rows, 8) + make_dirty_listings(rng, 8)) * (
            file_id > 0
        ):
            fields = {key: row[name] for name, key in FEED_FIELD_NAMES.items()}
            fields["lotSize"] = rng.choice([fields["lotSize"], "N/A", "$2,450"])
            record = [fields.get(key) for key in header] + ["surplus"]
            writer.writerow(record[: rng.choice([4, len(header), len(header) + 1])])
            buffer.write(rng.choice(["", "", "\n", "\r\n\n"]))
        loads.append(
            {"file_id": file_id, "file_name": "load.csv", "csv_text": buffer.getvalue()}
        )
    return loads


def _make_dirty_runs(rng):
    as_of = datetime(2025, 3, 1)
    boundaries = [as_of - timedelta(days) for days in (-1, 0, 7, 30, 65)]
    values_by_type = {
        "double": [None, nan, inf, 0.0, 0.1, 0.2, 0.3, 0.5, 150.0, 250.0, 500.0, 501.5],
        "bigint": [None, 0, 2, 3, 4, 5, 6, 49, 50, 100],
    }
    return [
        {
            "metric_id": metric_id,
            "run_ts": rng.choice(boundaries)
            + timedelta(microseconds=rng.choice([-1, 0, 1])),
            "created_at": rng.choice([None, NOON]),
            **{
                name: rng.choice(values_by_type[dtype])
                for name, dtype in METRIC_TYPES.items()
            },
        }
        for metric_id in rng.sample(range(900), 90)
    ]


def _make_dirty_events(rng):
    payloads = [
        None,
        '{"rmse": 612',
        '[{"rmse": 700}]',
        '{"rmse": 700} trailing',
        '{"rmse": "700", "total_rows": true, "inner": {"error": "no"}}',
        '{"rmse": 5.5e2, "error": "disk \\"full\\"\\n", "best_rmse": 1, "total_predictions": 2}',
        '{"rmse": 500, "error": null, "missing_values_pct": 0.07, "data_type": "base"}',
        '{"RMSE": 900, "prediction_drift": -0.5, "training_samples": 12345678901234567890}',
    ]
    kinds = ["start", "success", "failure", "quality", "performance", "drift", "Start"]
    job_types = ["training", "daily_predictions", "other"]
    events = [
        make_event(
            event_id,
            rng.choice(kinds),
            rng.choice(payloads),
            rng.randrange(60),
            rng.choice(job_types),
            rng.choice([0, 1, 719, 720]),
        )
        for event_id in range(300)
    ]
    return events + rng.sample(events, 40)


def _make_dirty_trials(rng):
    return [
        {
            "trial_id": trial_id,
            "search_id": rng.randrange(20),
            "started_at": NOON,
            "learning_rate": rng.choice([None, nan, 0.1]),
            "max_depth": rng.choice([None, 3, 9]),
            "rmse": rng.choice([None, nan, -inf, 200.0, 300.0]),
            "mse": rng.choice([None, inf, 4.0]),
        }
        for trial_id in range(60)
    ]


def make_dirty_tables(seed=7):
    """Build all tables with dirty data.

    Day 9 has one row, day 10 has no valid prices, and some weeks have no batches.
    """
    rng = random.Random(seed)
    base_rows = make_dirty_listings(rng, 1050)
    sparse_rows = [
        listing(9001, 9),
        listing(9002, 10, price=None),
        listing(9003, 10, price=nan),
    ]
    return make_static_tables() | {
        "listings": make_dirty_listings(rng, 420, days=(0, 5, 6, 7, 7, 30, 36))
        + sparse_rows,
        "training_base": base_rows,
        "drift_baseline": make_dirty_listings(rng, 300),
        "listing_pages": _make_dirty_pages(rng),
        "csv_loads": _make_dirty_loads(rng, base_rows),
        "run_metrics": _make_dirty_runs(rng),
        "job_events": _make_dirty_events(rng),
        "tuning_trials": _make_dirty_trials(rng),
    }


def make_learnable_tables():
    """Build tables with learnable rents, mixing edge-case rows into every model input."""

    def inject_edge_cases(rows):
        edge_cases = [
            {"id": None},
            {"id": None},
            {"id": ""},
            {"price": None},
            {"price": nan},
            {"latitude": nan, "lot_size": inf},
            {"longitude": None, "bathrooms": -inf},
            {"property_type": f"Yurt {len(rows)}"},
        ]
        dirty_rows = [row | overrides for row, overrides in zip(rows, edge_cases)]
        duplicate = rows[-1] | {"ingest_seq": 99_999, "row_no": 99_999}
        return [*dirty_rows, *rows[len(dirty_rows) :], duplicate]

    feed_records = [
        to_feed_record(row)
        for row in inject_edge_cases(make_market_listings(80, 900, seed=4))
    ]
    csv_text = "bedrooms,id,price\n1,twin,1500\n1,twin,1600\n1,twin,1600\nN/A,,call\n"
    return make_static_tables() | {
        "training_base": inject_edge_cases(make_market_listings(300)),
        "listings": inject_edge_cases(
            make_market_listings(400, 200, days=range(0, 18, 2), seed=2)
        ),
        "drift_baseline": make_market_listings(50, seed=3),
        "listing_pages": [make_page(1, 0, feed_records, on=20)],
        "csv_loads": [{"file_id": 1, "file_name": "load.csv", "csv_text": csv_text}],
    }
