"""Test that intermediate results are written to a scratch folder shared by all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillhouse.errors import TillhouseError
from tillhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    spooled,
)


def mock_cluster_session(conf):
    sc = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=sc)


def test_cluster_uses_configured_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(TillhouseError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(5)).rdd.toDebugString()


def test_spooled_files_are_deleted_on_context_exit(spark):
    with spooled(spark.range(5)) as df:
        spool_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert spool_file.exists() and df.count() == 5
    assert not spool_file.parent.exists()
