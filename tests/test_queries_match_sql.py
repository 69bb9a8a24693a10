"""Check that every deterministic query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tests.support import (
    CLUSTER_SETTINGS,
    SQL_STATEMENTS,
    assert_matches_sql,
    selected_tests,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for key, value in CLUSTER_SETTINGS.items():
        cluster_session.conf.set(key, value)
    dirty_tables = made_up.write_tables(
        tmp_path_factory.mktemp("dirty"), **made_up.make_dirty_tables()
    )
    setups = {"sample": (spark, small_tables), "dirty": (cluster_session, dirty_tables)}

    cases = [test.callspec.params for test in selected_tests(request)]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            assert_matches_sql, *setups[case["tables"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "dirty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    assert comparisons[tables, name].result()
