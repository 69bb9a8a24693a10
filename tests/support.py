"""Test helpers for comparing results, inspecting query plans and simulating crashes."""

import math
import uuid
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from fairrent.queries.catalog import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Keep small inputs spread across partitions, and broadcast only on an explicit hint.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stopping_at(owner, name):
    """Patch the named function to raise ``SimulatedCrash`` and assert that the block raises it."""
    with mock.patch.object(owner, name, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def selected_tests(request):
    """Return the tests in the requesting module that are selected for this session."""
    return [test for test in request.session.items if test.module is request.module]


def run_sql(folder, statement):
    """Run a DuckDB statement on the Parquet tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return [row[name] for row in records(df.select(name))]


def _sort_key(row):
    """Sort by non-float values first, so that rounding errors cannot misalign two results."""
    exact_values = [
        "" if isinstance(value, float) else repr(value) for value in row.values()
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(expected_row)
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def assert_matches_sql(spark, folder, name):
    actual = records(QUERIES[name](spark, str(folder)))
    assert_same_rows(actual, run_sql(folder, SQL_STATEMENTS[name]))
    return actual


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    label = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(label)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield (plans := [])
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    latest = status_store.executionsList(
        max(0, status_store.executionsCount() - 100), 100
    )
    executions = map(latest.apply, range(latest.size()))
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == label
    ]
