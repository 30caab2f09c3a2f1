"""Shared fixtures and a thread pool that runs independent tests concurrently.

On small tables, a job spends most of its time in query planning and leaves the cores idle. Tests
that take only parametrized values, ``SHARED_FIXTURES`` and temporary directories are therefore
submitted to the pool at session start; when pytest reaches one, it waits for the result. These
tests must not modify the shared SparkSession.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starcast.session import build_session
from tests.support.awkward import write_edge_case_tables, write_signed_points

SHARED_FIXTURES = ("spark", "tables", "sample", "awkward", "signed")
FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption("--serial", action="store_true", help="run one test at a time")


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def start_ahead(request, tmp_path_factory):
    pool = ThreadPoolExecutor(6)
    for item in (
        [] if request.config.getoption("serial", False) else request.session.items
    ):
        available_args = dict(item.callspec.params) if hasattr(item, "callspec") else {}
        required_params = inspect.signature(item.function).parameters
        if set(required_params) <= {
            *available_args,
            *SHARED_FIXTURES,
            "tmp_path",
            "output",
        }:
            tmp_dir = tmp_path_factory.mktemp("ahead")
            available_args |= {"tmp_path": tmp_dir, "output": str(tmp_dir / "output")}
            available_args |= {
                name: request.getfixturevalue(name)
                for name in SHARED_FIXTURES
                if name in required_params
            }
            kwargs = {name: available_args[name] for name in required_params}
            item.stash[FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def signed(spark, tmp_path_factory) -> str:
    return write_signed_points(tmp_path_factory.mktemp("signed"))


@pytest.fixture(scope="session")
def tables(sample, awkward, signed) -> dict[str, str]:
    return {"sample": sample, "awkward": awkward, "signed": signed}


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
