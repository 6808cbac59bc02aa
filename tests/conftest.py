import os
from pathlib import Path

import pytest

from reelmill.session import CHECKPOINT_SETTING, build_session
from tests import odd_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("reelmill tests", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    """Input tables with 200 stored movies."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Input tables with 2000 stored movies."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Input tables with a few hand-written edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_rows.TABLES, [])
    )


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")
