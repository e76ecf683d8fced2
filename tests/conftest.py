import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from keepstep import Warehouse
from keepstep.cli import get_builtin_queries
from keepstep.session import session_builder
from tests.naive.world import World
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with a non-UTC time zone, which must not affect results. Each task gets up to two attempts."""
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session with automatic broadcast joins disabled, to simulate query plans for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_world():
    return World(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_world(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_input_tables(folder, **generate_edge_case_tables(seed=2))
    return World(folder)


@pytest.fixture(scope="session", params=["sample", "odd"])
def world(request):
    return request.getfixturevalue(f"{request.param}_world")


@pytest.fixture(scope="session")
def ahead(spark):
    """Submit each distinct call to a thread pool once. Planning dominates small jobs, so several can share the cores."""
    pool = ThreadPoolExecutor(5)
    yield cache(pool.submit)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def selected(request):
    """Return a function that lists a parameter's distinct values across the tests selected for this run."""

    def get_param_values(param_name):
        param_sets = (
            item.callspec.params
            for item in request.session.items
            if hasattr(item, "callspec")
        )
        return list(
            dict.fromkeys(
                params[param_name] for params in param_sets if param_name in params
            )
        )

    return get_param_values


@pytest.fixture(scope="session")
def result(spark, as_if_large, world, odd_world, ahead, selected):
    """Return a function that maps a built-in query's name to its result on `world`, as an Arrow table.

    Queries on the edge-case tables run without automatic broadcast joins, as they would on large inputs.
    """
    session = as_if_large if world is odd_world else spark
    queries = get_builtin_queries()

    def run_query(name):
        return queries[name](session, world.folder).toArrow()

    for name in selected("query"):
        ahead(run_query, name)
    return lambda name: ahead(run_query, name).result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)
