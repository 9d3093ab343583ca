"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from ratewright.session import build_session
from tests import sample_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables with nulls, duplicates, ties and malformed text."""
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), **sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return sample_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once with broadcast joins and once without."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")
