"""Work folders come from the session's checkpoint folder."""

from __future__ import annotations

from casewise import session


def test_work_root_is_the_checkpoint_folder_and_runs_are_unique(spark):
    root = session.work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert first != second and first.startswith(f"{root}/casewise/job-")
    assert session.unique_name("t") != session.unique_name("t")
