"""Intermediate results are written only to shared storage that every executor can access."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmill import workspace


def make_stub_session(master: str, conf: dict[str, str]):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = workspace.create_scratch_folder(spark, "test")
    second = workspace.create_scratch_folder(spark, "test")
    assert first != second and first.startswith(workspace.get_shared_folder(spark))


@pytest.mark.parametrize(
    "save", [workspace.checkpoint_with_totals, workspace.stage_with_totals]
)
@pytest.mark.parametrize(("rows", "total"), [(0, None), (5, 10)])
def test_save_returns_dataframe_and_totals(spark, save, rows, total):
    saved_df, totals = save(spark.range(rows).distinct(), total=F.sum("id"))
    assert saved_df.count() == rows and totals == {"rows": rows, "total": total}


def test_run_concurrently_waits_for_running_jobs_before_raising(spark):
    finished = []

    def run_slow_job() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert finished
