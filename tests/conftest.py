import os

import pytest

from convlab.session import build_session
from convlab.sources.outputs import Output
from tests.awkward_tables import write_edge_case_tables

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Over loopback TCP, small results stall on delayed ACKs, which halves the training speed.
        "spark.python.unix.domain.socket.enabled": "true",
        # This zone has a DST gap on 10 March 2024, which exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(f"local[*,{TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(sample_tables(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(sample_tables(), "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Set Spark session options for the duration of one test."""
    changed_keys = []

    def set_option(key, value):
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)
