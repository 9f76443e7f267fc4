"""Shared fixtures and the ``side_by_side`` marker for concurrent tests.

A single small Spark job leaves most cores idle, so a module's marked tests run concurrently in a
thread pool and are reported individually. They may be parametrized and may use ``tmp_path`` and
module- or session-scoped fixtures.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from matwarden.session import build_session
from tests.made_up_data import generate_edge_case_tables, write_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


class DatasetFolders(dict):
    """Input folders by dataset name. Only the three sample data sizes need ``TEST_DATA_DIR``."""

    def __missing__(self, size):
        scale_factor = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[size]
        return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "side_by_side: runs together with others of its module"
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="module", autouse=True)
def _start_side_by_side(request, tmp_path_factory):
    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            param_names = inspect.signature(item.function).parameters
            item.stash[_OUTCOME_KEY] = pool.submit(
                item.function, *(resolve_argument(item, n) for n in param_names)
            )
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.local.dir": str(tmp_path_factory.mktemp("spark")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    tables = generate_edge_case_tables(seed=1)
    empty_tables = {name: table.slice(0, 0) for name, table in tables.items()}
    return DatasetFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), tables),
        empty=write_tables(tmp_path_factory.mktemp("empty"), empty_tables),
    )


@pytest.fixture(scope="session")
def small(folders):
    return folders["small"]


@pytest.fixture(scope="session")
def awkward(folders):
    return folders["awkward"]
