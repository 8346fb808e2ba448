"""Writes to folder-backed and database tables are atomic."""

import logging
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmill import files
from reelmill.sinks.folder import FolderStore
from reelmill.sinks.keyed import SHARDS_SETTING, KeyedTable
from reelmill.sinks.progress import LoadProgress
from tests.support import to_sorted_rows, settings


@pytest.fixture(params=["store", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def ids(target, table: str) -> list[int]:
    return [value for (value,) in to_sorted_rows(target.read(table))]


def test_failed_load_reports_progress_but_not_completion(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelmill")
    with pytest.raises(InterruptedError), LoadProgress(
        spark, "numbers", every=10
    ) as progress:
        progress.counted(spark.range(30)).write.parquet(str(tmp_path / "numbers"))
        deadline = time.monotonic() + 30
        while "rows 10 to 20" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
        raise InterruptedError
    assert [report.row_to for report in progress.reports] == [10, 20]


def test_batch_id_is_applied_once_across_restarts(spark, store):
    def append_row(commit):
        commit.append("numbers", spark.range(1))

    batch_ids = ["2025/01/*", "1-1", "1", "2025/01/*", "1"]
    applied = [
        FolderStore(spark, store.root).apply_once(batch_id, append_row)
        for batch_id in batch_ids
    ]
    assert applied == [True, True, True, False, False] and store.count("numbers") == 3


def test_concurrent_writers_cannot_commit_same_version(spark, store, monkeypatch):
    write_text = files.write_text

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        store.apply_once(
            "rival", lambda commit: commit.append("numbers", spark.range(1))
        )
        write_text(*args)

    monkeypatch.setattr(files, "write_text", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        store.apply_once(
            "mine", lambda commit: commit.append("numbers", spark.range(5))
        )
    assert (
        ids(store, "numbers") == [0]
        and store.has_batch("rival")
        and not store.has_batch("mine")
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_merged_batches_are_periodically_compacted(spark, store):
    totals = KeyedTable("totals", "id", add_up, most_batches=2)
    for size in range(1, 6):
        with store.commit() as commit:
            assert (
                totals.merge(commit, spark.range(size).withColumn("n", lit(1))) == size
            )
        assert all(len(batches) <= 2 for _, *batches in totals.piles(commit).values())
    assert to_sorted_rows(totals.read(store.snapshot())) == [
        (0, 5),
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]
    assert to_sorted_rows(totals.read(store.snapshot(), only=spark.range(1, 2))) == [
        (1, 4)
    ]


def test_single_key_batch_reads_and_rewrites_only_its_shard(spark, store):
    agg_inputs = []
    totals = KeyedTable(
        "totals",
        "id",
        lambda rows: agg_inputs.append(rows) or add_up(rows),
        most_batches=1,
    )
    with settings(spark, {SHARDS_SETTING: "6"}), store.commit() as commit:
        totals.start(commit, spark.range(200).selectExpr("id", "1L AS n"))
    before = totals.piles(store.snapshot())
    key_df = spark.range(7, 8)
    for batch_id in "ab":
        store.apply_once(batch_id, totals.merge, key_df.selectExpr("id", "1L AS n"))
    (changed_shard,) = (
        shard
        for shard, folders in totals.piles(store.snapshot()).items()
        if folders != before[shard]
    )
    assert (
        len(before) == 6
        and before[changed_shard][0] not in store.snapshot().tables["totals"].folders
    )

    pruned_df = totals.read(store.snapshot(), only=key_df)
    assert to_sorted_rows(pruned_df) == [(7, 3)]
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        f"shard={changed_shard}"
    }
    assert to_sorted_rows(totals.read(store.snapshot())) == [
        (key, 3 if key == 7 else 1) for key in range(200)
    ]
    assert {key for rows in agg_inputs for key, _ in to_sorted_rows(rows)} == {7}
