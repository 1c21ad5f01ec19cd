"""Fixtures for the shared Spark session, the end-to-end test datasets and query execution."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir

import pytest

from tests import odd_tables
from tests.support import Tables, data_folder, write_tables
from tomegraph import scratch
from tomegraph.session import HOT_KEY_ROWS, build_session, temporary_settings

# Reduce compilation and allocation overhead, which dominates when running thousands of tiny jobs.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Disable auto-broadcast and treat keys with more than two rows as hot, so tiny inputs exercise the salted paths.
_LARGE_DATA_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "2"}

_MAX_CONCURRENT_QUERIES = 4


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so that, as on a cluster, Python workers cannot import the package from the cwd.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    scratch.release(session)


@pytest.fixture
def as_on_large_data(spark):
    with temporary_settings(spark, _LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def delivered(request):
    return Tables(data_folder(request.config.getoption("scale")))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Tables(odd_tables.write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["delivered", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(request, query, tables, query_runs):
    """Return the result of the test's ``query`` on its ``tables``. Edge-case tables use the large-data settings."""
    return query_runs[_get_run_key(request.node)].result()


@pytest.fixture(scope="session")
def query_runs(request, spark, delivered, odd, empty):
    """Run the queries of all selected tests concurrently in separate sessions, since each mostly waits."""
    data_dirs = {
        "delivered": delivered.folder,
        "odd": odd.folder,
        "empty": empty.folder,
    }

    def run_query(query, dataset):
        session = spark.newSession()
        for key, value in _LARGE_DATA_SETTINGS.items() if dataset == "odd" else ():
            session.conf.set(key, value)
        return scratch.checkpoint(query(session, data_dirs[dataset]))

    run_keys = dict.fromkeys(
        _get_run_key(item)
        for item in request.session.items
        if "result" in item.fixturenames
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        return {key: pool.submit(run_query, *key) for key in run_keys}


def _get_run_key(item):
    return item.callspec.params["query"], item.callspec.params["tables"]
