import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from stationlab import session
from stationlab.learners.points import PointBlocks


def mock_unconfigured_session(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_unconfigured_session(master))


def test_local_session_creates_checkpoint_dir():
    spark = mock_unconfigured_session("local[2]")
    checkpoint_dir = session.get_shared_folder(spark)
    assert Path(checkpoint_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_paths_are_unique_and_under_configured_dir():
    spark = mock_unconfigured_session("yarn")
    spark.conf.get.return_value = "hdfs:///shared/"
    first, second = (session.new_scratch_path(spark, "report") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/stationlab/report-")


def test_point_blocks_survive_cache_eviction(spark):
    points = spark.range(50_000).select(array(col("id") * 1.0).alias("features"))
    with PointBlocks(points, 1) as blocks:
        before = blocks.total(lambda block: block.sum(axis=0))
        spark.catalog.clearCache()
        after = blocks.total(lambda block: block.sum(axis=0))
    assert before == after == np.arange(50_000).sum()
