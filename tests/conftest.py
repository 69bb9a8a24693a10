import os
from pathlib import Path

import pytest

from fairrent.session import build_session
from fairrent.sources.workspace import Workspace
from tests import made_up
from tests.support import CLUSTER_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture
def open_workspace(spark, tmp_path):
    """Return a Workspace factory that writes the given input tables plus stations and models."""

    def make_workspace(**tables) -> Workspace:
        input_dir = made_up.write_tables(
            tmp_path / "in", **(made_up.make_static_tables() | tables)
        )
        return Workspace(spark, input_dir, str(tmp_path / "out"))

    return make_workspace
