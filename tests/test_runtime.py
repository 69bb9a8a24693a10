from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from fairrent import runtime
from tests.support import get_physical_plan


def make_stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {runtime.CHECKPOINT_SETTING: checkpoint_dir}
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_shared_dir_is_read_from_session_config():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert runtime.get_shared_dir(session) == "hdfs:///shared"
    assert session.chosen == ["hdfs:///shared/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(make_stub_session(master, None))


def test_local_session_uses_default_shared_dir():
    session = make_stub_session("local[2]", None)
    assert [runtime.get_shared_dir(session)] == session.chosen


def test_only_small_tables_are_broadcast(spark):
    def get_join_plan(max_rows):
        lookup_df = runtime.broadcast_if_small(spark.range(10), max_rows)
        return get_physical_plan(spark.range(100).join(lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(max_rows=10)
    assert "Broadcast" not in get_join_plan(max_rows=9)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        runtime.collect_at_most(spark.range(3), 2, "things")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    assert runtime.run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_write_partitioned_handles_more_keys_than_max_open_files(spark, tmp_path, form):
    num_keys = 2 * runtime.MAX_OPEN_FILES
    output_dir = str(tmp_path / "rows")
    df = spark.range(200, numPartitions=1).selectExpr("id", f"id % {num_keys} AS key")
    runtime.write_partitioned(df, output_dir, ["key"], form)
    stored_df = spark.read.load(output_dir, form, "id bigint, key bigint")
    assert sorted(map(tuple, stored_df.collect())) == [
        (n, n % num_keys) for n in range(200)
    ]
    assert spark.conf.get(runtime.OPEN_FILES_SETTING, None) is None


def test_concurrent_writers_stay_enabled_until_last_write_ends(spark):
    with ExitStack() as first_write, ExitStack() as second_write:
        first_write.enter_context(runtime._concurrent_output_writers(spark))
        second_write.enter_context(runtime._concurrent_output_writers(spark))
        first_write.close()
        assert spark.conf.get(runtime.OPEN_FILES_SETTING) == str(runtime.MAX_OPEN_FILES)
    assert spark.conf.get(runtime.OPEN_FILES_SETTING, None) is None


def test_write_partitioned_preserves_session_open_file_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(runtime.OPEN_FILES_SETTING, "3")
    runtime.write_partitioned(
        session.range(2).selectExpr("id", "1 AS key"), f"{tmp_path}/a", ["key"]
    )
    assert session.conf.get(runtime.OPEN_FILES_SETTING) == "3"
