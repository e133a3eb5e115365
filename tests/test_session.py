"""Scratch space comes from the session's shared checkpoint folder, fresh for every run."""

from __future__ import annotations

from hrlake.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first.startswith(root) and second.startswith(root)
    assert first != second
    assert spark.sparkContext.getCheckpointDir() is not None
