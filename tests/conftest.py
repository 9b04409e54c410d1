"""Shared fixtures for the Spark session and test data directories."""

import os
from random import Random

import pytest

from forumlake.operators import joins, ordering
from forumlake.session import build_session
from forumlake.sources.store import Store
from tests.awkward_forum import write_edge_case_forum, write_order_tables
from tests.support import write_forum


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The optimising JIT compiler only adds overhead when running thousands of tiny queries.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("forumlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_forum(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_order_tables(data_dir, Random(0), size=0)
    return write_forum(data_dir)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-data code paths (group slicing and join salting) on small inputs."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", ordering.SAMPLES_PER_SLICE)
    monkeypatch.setattr(joins, "estimated_size", lambda df: 2**63)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
