"""Where jobs put what they write."""

from __future__ import annotations

from recordframe.session import ensure_checkpoint_dir, new_output_path, shared_dir


def test_outputs_go_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_output_path(spark, "job"), new_output_path(spark, "job")
    assert first != second
    assert first.startswith(base + "/recordframe-output/job-")


def test_checkpoint_folder_is_kept(spark):
    current = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == current
