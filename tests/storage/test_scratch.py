from pathlib import Path
from types import SimpleNamespace

import pytest

from celltide.session import run_concurrently
from celltide.storage.scratch import (
    materialize,
    get_scratch_root,
    temporary_intermediates,
)


def test_context_manager_removes_only_its_own_intermediates(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outside")
    with temporary_intermediates(spark):
        run_concurrently(spark, [lambda: materialize(outer_df, "inside")] * 2)
        assert len(list(checkpoint_dir.glob("inside-*"))) == 2
    assert not list(checkpoint_dir.glob("inside-*"))
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
