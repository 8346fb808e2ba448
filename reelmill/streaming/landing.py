"""Streaming ingestion of votes into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, expr, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelmill.plans.publishing.refresh import RATINGS
from reelmill.schemas import VOTE_COLUMNS, VOTE_HEADER
from reelmill.sinks.folder import Commit, FolderStore
from reelmill.sources.ratings import with_csv_names, with_vote_names
from reelmill.sources.replay import replay_files
from reelmill.sources.tables import read_table
from reelmill.streaming.runner import (
    FILES_PER_BATCH,
    backfill_feed,
    start_stream,
    stream_ratings_csv,
)

DISTINCT_VOTES = "distinct_votes"


def microbatch_load(
    input_dir: str, store: FolderStore, files_per_batch: int = FILES_PER_BATCH
) -> list[int]:
    """Append unprocessed ratings files as is. Return the row count of each batch, which is also logged."""
    row_counts = []

    def append(commit: Commit, votes: DataFrame) -> None:
        row_counts.append(commit.append(RATINGS, votes))

    start_stream(
        stream_ratings_csv(store.spark, input_dir, files_per_batch),
        store,
        RATINGS,
        append,
    ).awaitTermination()
    return row_counts


def dedupe_vote_stream(feed: DataFrame) -> DataFrame:
    """Deduplicate a vote stream, emitting each vote in the micro-batch where it first appears.

    A streaming `dropDuplicates` would shuffle all duplicates of a vote to one task; partial aggregation
    reduces them first. In a stream, `current_timestamp` is the batch timestamp and is stable across retries.
    Duplicates can arrive years apart, so there is no watermark and the state holds one entry per vote.
    """
    grouped = feed.withColumn("batch_time", current_timestamp()).groupBy(*VOTE_COLUMNS)
    return (
        grouped.agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def land_distinct_votes(
    feed: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Append each distinct vote once, ignoring redeliveries."""
    return start_stream(
        dedupe_vote_stream(feed),
        store,
        DISTINCT_VOTES,
        lambda commit, votes: commit.append(DISTINCT_VOTES, votes),
        every,
    )


def ratings_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings in three deliveries, restarting the stream after each, and count the stored copies per vote.

    The fourth run finds no new files.
    """
    votes = with_csv_names(read_table(spark, data_dir, "ratings"))
    store = FolderStore.scratch(spark, "stream")
    for input_dir in replay_files(
        votes, pmod(xxhash64(*VOTE_HEADER), 3), "csv", header=True
    ):
        microbatch_load(input_dir, store)
    microbatch_load(input_dir, store)
    return (
        with_vote_names(store.read(RATINGS))
        .groupBy(*VOTE_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def stream_votes_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and return the deduplicated votes."""
    return backfill_feed(spark, data_dir, land_distinct_votes).read(DISTINCT_VOTES)
