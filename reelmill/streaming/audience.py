"""Voter milestones and rating sessions, both of which late-arriving votes can change retroactively.

Votes can arrive years late, so no watermark could finalise these results. They are kept in stored tables
instead of streaming state, as partial aggregates that any later vote can still be merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.dates import epoch_to_timestamp
from reelmill.functions.votes import is_valid_vote
from reelmill.operators.ordering import top_per_group
from reelmill.sinks.folder import Commit, FolderStore, Snapshot
from reelmill.sinks.keyed import KeyedTable
from reelmill.streaming.runner import backfill_feed, start_stream

VOTER_MILESTONES = (10, 100, 1000)
SESSION_GAP_SECONDS = 1800


def _rank_earliest_voters(votes: DataFrame) -> DataFrame:
    """Rank each film's earliest voters. Times only move earlier, so voters past the last milestone can be dropped."""
    voters_df = votes.groupBy("movie_id", "user_id").agg(
        F.min("rated_epoch").alias("rated_epoch")
    )
    return top_per_group(
        voters_df,
        ["movie_id"],
        ["rated_epoch", "user_id"],
        max(VOTER_MILESTONES),
        "voter_no",
    )


def _keep_earliest_milestones(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id", "milestone").agg(
        F.min("reached_at").alias("reached_at")
    )


def _merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge a user's votes or partial sessions that fall within the session gap of each other.

    Rows that start in the same half-hour bucket always share a session, so they are pre-aggregated. This
    leaves at most 48 rows per day to sort, even for the most active user.
    """
    aggregations = [
        expr("min(first_epoch) AS first_epoch"),
        expr("max(last_epoch) AS last_epoch"),
        expr("sum(votes) AS votes"),
        expr("sum(stars) AS stars"),
    ]
    buckets_df = parts.groupBy(
        "user_id", expr(f"first_epoch div {SESSION_GAP_SECONDS} AS slot")
    ).agg(*aggregations)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("first_epoch") - F.max("last_epoch").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = buckets_df.withColumn("is_new", gap > SESSION_GAP_SECONDS).withColumn(
        "session_no",
        count_if("is_new").over(user_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        numbered_df.groupBy("user_id", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


FIRST_VOTERS = KeyedTable("first_voters", "movie_id", _rank_earliest_voters)
MILESTONES = KeyedTable("milestones", "movie_id", _keep_earliest_milestones)
SESSIONS = KeyedTable("sessions", "user_id", _merge_sessions)


def track_milestones(
    feed: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Record when each film reached each of the `VOTER_MILESTONES`, updating the times as late votes arrive."""

    def write_batch(commit: Commit, votes: DataFrame) -> None:
        FIRST_VOTERS.merge(commit, votes)
        changed_keys_df = (
            FIRST_VOTERS.changes(commit).filter("voter_no = 1").select("movie_id")
        )
        voters_df = FIRST_VOTERS.read(commit, only=changed_keys_df).filter(
            col("voter_no").isin(*VOTER_MILESTONES)
        )
        milestones_df = voters_df.select(
            "movie_id", "voter_no", epoch_to_timestamp(col("rated_epoch"))
        )
        MILESTONES.merge(
            commit,
            milestones_df.toDF("movie_id", "milestone", "reached_at"),
            combined=True,
        )

    return start_stream(
        feed.filter(is_valid_vote()), store, MILESTONES.name, write_batch, every
    )


def track_sessions(
    feed: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Group each user's votes into sessions. A late vote can extend a stored session or merge two."""
    votes_df = feed.filter(is_valid_vote()).selectExpr(
        "user_id",
        "rated_epoch AS first_epoch",
        "rated_epoch AS last_epoch",
        "1 AS votes",
        "rating AS stars",
    )
    return start_stream(votes_df, store, SESSIONS.name, SESSIONS.merge, every)


def read_user_sessions(snapshot: Snapshot) -> DataFrame:
    """Read the stored sessions with their UTC start and end times and mean rating."""
    return SESSIONS.read(snapshot).select(
        "user_id",
        epoch_to_timestamp(col("first_epoch")).alias("started_at"),
        epoch_to_timestamp(col("last_epoch")).alias("ended_at"),
        "votes",
        expr("stars / votes AS mean_rating"),
    )


def stream_vote_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each film in the feed reached 10, 100 and 1,000 voters, as an early indicator of popularity."""
    return MILESTONES.read(backfill_feed(spark, data_dir, track_milestones))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions in the feed, to distinguish bulk rating from ratings of recently watched films."""
    return read_user_sessions(backfill_feed(spark, data_dir, track_sessions))
