import os
from pathlib import Path

import pytest

from forecourt.operators.joins import BROADCAST_LIMIT_SETTING
from forecourt.reporting import captured_reports
from forecourt.session import build_session
from tests.support.odd_rows import with_edge_case_rows
from tests.support.tables import Tables, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder instead of the built-in odd tables",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="take the large-table path in every join",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a non-UTC zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Copenhagen",
    }
    if pytestconfig.getoption("--no-broadcast", False):
        settings |= _NO_BROADCAST_SETTINGS
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


_NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_settings(spark, _NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory, pytestconfig):
    """The smallest sample tables, plus handwritten edge-case rows and a hot key."""
    if tables_dir := pytestconfig.getoption("--tables", None):
        return Tables(tables_dir)
    return Tables.write(
        tmp_path_factory.mktemp("odd"),
        **with_edge_case_rows(Tables(data_root / "sf0.001")),
    )


@pytest.fixture(scope="session")
def larger_tables(data_root):
    """Sample tables large enough for meaningful holdout accuracy."""
    return Tables(data_root / "sf0.01")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def reports():
    with captured_reports() as captured:
        yield captured
