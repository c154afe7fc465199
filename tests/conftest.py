import os
from pathlib import Path

import pytest

from stationlab.session import build_session, session_setting
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given tables to a new folder, leaving the others empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
