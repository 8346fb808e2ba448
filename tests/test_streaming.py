"""Streaming jobs produce the same result regardless of row order or where a run is interrupted."""

import json
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, pmod

from reelmill.plans.deliveries.scans import SCRAPE_QUARANTINE
from reelmill.schemas import TABLE_SCHEMAS
from reelmill.sinks.folder import FolderStore
from reelmill.sources.replay import replay_files
from reelmill.sources.tables import read_table
from reelmill.streaming import audience, changes, landing, tallies
from reelmill.streaming.runner import backfill_feed, stream_table, stream_whole_files
from reelmill.workspace import checkpoint
from tests.support import (
    assert_matches_sql,
    get_expected_rows,
    to_sorted_rows,
    settings,
)


class FaultInjectingStore(FolderStore):
    """Fails the job once just before its first batch is committed, and once just after its second."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.calls = 0

    def apply_once(self, batch_id, write, *batch):
        def write_and_fail(*args):
            write(*args)
            raise InterruptedError

        self.calls += 1
        applied = super().apply_once(
            batch_id, write_and_fail if self.calls == 1 else write, *batch
        )
        if self.calls == 3:
            raise InterruptedError
        return applied


def run_with_restarts(spark, data_dir, tmp_path, table, job) -> FolderStore:
    df = read_table(spark, data_dir, table)
    store = FaultInjectingStore(spark, str(tmp_path / "store"))
    restarts = 0
    for input_dir in replay_files(df, pmod(monotonically_increasing_id(), 3)):
        try:
            job(stream_table(spark, input_dir, table), store).awaitTermination()
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
            restarts += 1
            job(stream_table(spark, input_dir, table), store).awaitTermination()
    assert restarts == 2
    return store


@pytest.mark.parametrize("film_count", [0, 1])
def test_low_budget_tally_handles_empty_film_partitions(spark, odd_dir, film_count):
    films = checkpoint(
        spark.range(film_count).selectExpr(
            "id AS kaggle_id", "'Kiln' AS title", "1e6 AS budget"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot = backfill_feed(
            spark, odd_dir, partial(tallies.tally_low_budget_films, films=films)
        )
    expected_votes = sum(
        row[1] == 0 for row in get_expected_rows(odd_dir, "valid_feed")
    )
    assert (
        to_sorted_rows(tallies.low_budget_tally(snapshot).select("votes"))
        == [(expected_votes,)] * film_count
    )


def test_low_budget_tally_keeps_one_row_when_budget_changes(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    vote = spark.createDataFrame(
        [(1, 7, 3.0, 0, datetime(2025, 1, 1))], TABLE_SCHEMAS["rating_feed"]
    )
    for budget in (2e6, 1e6):
        vote.write.parquet(input_dir, "append")
        films = spark.createDataFrame(
            [(7, "Kiln", budget)], "kaggle_id bigint, title string, budget double"
        )
        tallies.tally_low_budget_films(
            stream_table(spark, input_dir, "rating_feed"), store, films
        ).awaitTermination()
    assert [
        row[:4] for row in to_sorted_rows(tallies.low_budget_tally(store.snapshot()))
    ] == [(7, "Kiln", 1e6, 2)]


def test_every_vote_is_counted_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    store = run_with_restarts(
        spark, odd_dir, tmp_path, "rating_feed", tallies.count_daily_votes
    )
    daily_votes = tallies.daily_votes(store.snapshot())
    assert_matches_sql(daily_votes, odd_dir, "stream_daily_votes")
    vote_count = daily_votes.agg(F.sum("votes")).first()[0]
    assert (
        vote_count + store.count(tallies.VOTES_QUARANTINE)
        == read_table(spark, odd_dir, "rating_feed").count()
    )


def test_interrupted_ratings_load_resumes_with_remaining_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = FaultInjectingStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    for file_index in range(4):
        (input_dir / f"{file_index}.csv").write_text(
            "userId,movieId,rating,timestamp\n1,2,3.5,4\n,,,\n"
        )
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            landing.microbatch_load(str(input_dir), store, files_per_batch=1)
    assert landing.microbatch_load(str(input_dir), store, files_per_batch=1) == [2, 2]
    assert landing.microbatch_load(str(input_dir), store) == []
    assert (
        to_sorted_rows(store.read("ratings"))
        == [(None,) * 4] * 4 + [(1, 2, 3.5, 4)] * 4
    )


def test_late_vote_from_evicted_voter_updates_all_milestones(spark, store, tmp_path):
    def process_votes(votes):
        rows = [(user, 7, 3.0, epoch, datetime(2025, 1, 1)) for user, epoch in votes]
        spark.createDataFrame(rows, TABLE_SCHEMAS["rating_feed"]).coalesce(
            1
        ).write.parquet(str(tmp_path / "inbox"), "append")
        audience.track_milestones(
            stream_table(spark, str(tmp_path / "inbox"), "rating_feed"), store
        ).awaitTermination()
        milestones = to_sorted_rows(audience.MILESTONES.read(store.snapshot()))
        return [
            (reached_at - datetime(1970, 1, 1)).total_seconds()
            for *_, reached_at in milestones
        ]

    assert process_votes((user, user) for user in range(1, 1201)) == [10, 100, 1000]
    assert process_votes([(1200, 0), (1, 0), (1100, 5000)]) == [9, 99, 999]


def test_new_films_are_registered_from_json_files(spark, store, tmp_path):
    def make_page(number, title):
        return {"Director": "x", "imdb_link": f"tt000000{number}", "title": title}

    input_dir = tmp_path / "inbox"
    known_films = spark.sql("SELECT 'tt0000001' AS imdb_id")
    input_dir.mkdir()
    (input_dir / "cut-2025-01-02.json").write_text("[{")
    files = {
        "b-2025-01-02.json": [make_page(1, "Old"), make_page(2, "Later")],
        "a-2025-01-01.json": [make_page(2, "First")],
    }
    for name, pages in files.items():
        (input_dir / name).write_text(json.dumps(pages, indent=1))
        changes.register_new_films(
            stream_whole_files(spark, str(input_dir)), store, known_films
        ).awaitTermination()
    registered = to_sorted_rows(changes.NEW_FILMS.read(store.snapshot()))
    assert registered == [
        ("tt0000002", date(2025, 1, 1), "a-2025-01-01.json", 0, "First", None, None, 2)
    ]
    assert to_sorted_rows(
        store.read(SCRAPE_QUARANTINE).select("file_name", "reason")
    ) == [("cut-2025-01-02.json", "not_array")]
