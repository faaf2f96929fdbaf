"""Shared Spark session and test data fixtures.

On tables this small, Spark spends its time planning and waiting rather than computing. Tests that need only the
``spark``, ``data_dirs`` and ``tmp_path`` fixtures are therefore submitted to a thread pool at session start, and
each result is reported when pytest reaches that test.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from ordermill.session import build_session
from tests import samples

GENERATED_DATASETS = {"small": "sf0.001", "medium": "sf0.01"}
TEST_THREADS = 5
FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={base_dir}/derby.log",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataDirs(dict):
    """Dataset directories by name. Generated datasets resolve lazily, so only tests using them need TEST_DATA_DIR."""

    def __missing__(self, size: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], GENERATED_DATASETS[size]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Return the Parquet dataset directories: two generated sizes, the edge cases in ``samples``, and empty tables."""
    return DataDirs(
        awkward=samples.write_parquet_tables(
            samples.EDGE_CASE_TABLES, tmp_path_factory.mktemp("awkward")
        ),
        empty=samples.write_parquet_tables({}, tmp_path_factory.mktemp("empty")),
    )


def _parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _can_run_concurrently(item) -> bool:
    return inspect.signature(item.function).parameters.keys() <= {
        "spark",
        "data_dirs",
        "tmp_path",
        *_parameters(item),
    }


def pytest_collection_modifyitems(items):
    """Run the serial tests first so that they overlap with the tests in the thread pool."""
    items.sort(key=_can_run_concurrently)


@pytest.fixture(scope="session", autouse=True)
def head_start(request, spark, data_dirs, tmp_path_factory):
    """Submit every selected test that can run concurrently to a thread pool."""
    with ThreadPoolExecutor(TEST_THREADS) as pool:
        for item in filter(_can_run_concurrently, request.session.items):
            available_args = {
                "spark": spark,
                "data_dirs": data_dirs,
                "tmp_path": tmp_path_factory.mktemp("test"),
            }
            available_args |= _parameters(item)
            kwargs = {
                name: available_args[name]
                for name in inspect.signature(item.function).parameters
            }
            if FUTURE_KEY not in item.stash:
                item.stash[FUTURE_KEY] = pool.submit(item.function, **kwargs)
        yield
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted test instead of running it again."""
    if FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_KEY].result()
    return True
