from __future__ import annotations

import pytest

from tests.support import settings


@pytest.fixture(scope="package")
def spark(spark):
    """Use fewer shuffle partitions: the operators run many short jobs, so task overhead dominates on small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
