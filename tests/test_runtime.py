"""Tests for resolving the storage location of intermediate data."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillroll.runtime import shared_folder
from tillroll.sources.database import Database


def session(master, conf):
    """Return a mock SparkSession for a configuration that cannot be started in the test environment."""
    spark = Mock()
    spark.conf.get, spark.conf.getAll = conf.get, conf
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize(
    ("in_use", "is_set"),
    [(None, True), ("file:/other/1", True), ("hdfs://host/shared/1", False)],
)
def test_uses_configured_checkpoint_dir(in_use, is_set):
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    spark.sparkContext.getCheckpointDir.return_value = in_use
    assert shared_folder(spark) == "hdfs:///shared"
    assert spark.sparkContext.setCheckpointDir.called == is_set


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, {}))
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(session(master, {}))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    spark = session("local[8]", {})
    checkpoint_dir = shared_folder(spark)
    assert Path(checkpoint_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
