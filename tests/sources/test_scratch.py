from unittest.mock import Mock

import pytest

from coverbook.sources import files
from coverbook.sources.scratch import shared_folder, staged, staged_briefly


def test_staging_tables_are_written_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in staged(spark.range(3)).inputFiles())


def test_temporary_staging_files_are_deleted_on_exit(spark):
    with staged_briefly(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert not any(files.exists(spark, path) for path in staged_df.inputFiles())


def test_cluster_requires_configured_checkpoint_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
