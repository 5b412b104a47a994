import os
from contextlib import closing
from pathlib import Path

import pytest

from lingomart.session import build_session
from lingomart.sources.folders import Folder
from tests.support import awkward
from tests.support.results import QueryResults
from tests.support.tables import InputTables, write_tables

TABLE_SETS = ("sample", "awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the whole-table comparisons on this folder, or on one of {TABLE_SETS}",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("--tables", None) or TABLE_SETS
        metafunc.parametrize("tables", table_sets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session", name="awkward")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def tables(request):
    """Return the input tables for the parametrized table set name or directory."""
    if request.param in TABLE_SETS:
        return request.getfixturevalue(request.param)
    return InputTables(Path(request.param))


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Yield the results of running the test module's ``QUERIES`` on ``tables``."""
    with closing(QueryResults(spark, tables, request.module.QUERIES)) as query_results:
        yield query_results
