"""Shared folders of a session stay the same across calls."""

from __future__ import annotations

from patientweave.session import fixed_dir, run_dir, shared_dir


def test_shared_root_and_fixed_folders_are_stable(spark):
    assert shared_dir(spark) == shared_dir(spark)
    assert fixed_dir(spark, "publish", "/data/a") == fixed_dir(spark, "publish", "/data/a")
    assert fixed_dir(spark, "publish", "/data/a") != fixed_dir(spark, "publish", "/data/b")
    assert run_dir(spark, "x") != run_dir(spark, "x")
    assert spark.sparkContext.getCheckpointDir() is not None
