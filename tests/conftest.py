from __future__ import annotations

import pytest

from tests.snapshots import write_empty_snapshot, write_edge_case_snapshot
from tests.support import LARGE_SCALE_CONF, settings
from tillroll import Warehouse, start_session
from tillroll.runtime import unique_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # A JVM time zone with daylight saving time exposes any timestamp that is converted through local time.
    java_options = f"-Duser.timezone=America/New_York -Dderby.system.home={base_dir} -XX:+UseParallelGC"
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, unique_name("test"), str(tmp_path / "database"))


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(spark, request):
    """Run a test twice: once on the code paths for small data and once on those for large, skewed data."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_empty_snapshot(tmp_path_factory.mktemp("empty"))
