"""Test scratch directories for intermediate results, and Spark config defaults and overrides."""

from unittest import mock

import pytest

from staylake.plans.workspace import Workspace
from staylake.scratch import ScratchDir, get_shared_root
from staylake.session import get_job_defaults, settings, get_state_store_defaults
from tests.helpers import to_local_path


def test_scratch_dir_cleanup_removes_only_its_own_directory(spark):
    other_dir = ScratchDir(spark)
    with ScratchDir(spark) as temp_dir:
        assert temp_dir.keep(spark.range(5)).count() == 5
        assert to_local_path(temp_dir.location).parent == to_local_path(
            get_shared_root(spark)
        )
    assert (
        not to_local_path(temp_dir.location).exists()
        and to_local_path(other_dir.location).exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_root(mock_spark) == "hdfs:///shared"


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), settings(
        spark, {"spark.sql.shuffle.partitions": "1", "new": "1"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_settings_do_not_depend_on_input_size(spark, odd_extract):
    with Workspace(spark, odd_extract) as workspace:
        original_conf = spark.conf.getAll
        workspace.extract("bookings")
        assert spark.conf.getAll == original_conf


def test_shuffle_and_state_partition_counts_include_pending_executors():
    conf = {"spark.executor.instances": "1000", "spark.executor.cores": "4"}
    mock_spark = mock.Mock(conf=conf)
    mock_spark.sparkContext.defaultParallelism = 2
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert get_job_defaults(mock_spark)[initial_partitions_key] == "64000"
    assert (
        get_state_store_defaults(mock_spark)["spark.sql.shuffle.partitions"] == "4000"
    )
    conf["spark.sql.shuffle.partitions"] = "500"
    assert initial_partitions_key not in get_job_defaults(mock_spark)
