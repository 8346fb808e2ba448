"""Merge new votes into stored results without rescanning historical votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from reelmill.functions.votes import is_valid_vote
from reelmill.plans.ratings.histograms import add_histograms, vote_histogram
from reelmill.plans.ratings.votes import latest_per_pair, vote_order
from reelmill.sinks.folder import Commit, FolderStore
from reelmill.sinks.keyed import KeyedTable
from reelmill.sources.replay import day_number, replay_batches
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently

INVALID_VOTES = "invalid_votes"

HISTOGRAM = KeyedTable("histogram", "movie_id", add_histograms)


def merge_into_histogram(commit: Commit, votes: DataFrame) -> None:
    """Add a batch of votes to the stored histogram. Not idempotent: only the batch id prevents double counting."""
    HISTOGRAM.merge(commit, vote_histogram(votes), combined=True)


def _merge_latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote per user and film, with an `outcome` relative to the initial load."""
    latest_votes = latest_per_pair(
        votes,
        was_there=expr("bool_or(outcome <> 'inserted')"),
        started_as=F.max(when(col("outcome") == "unchanged", vote_order())),
    )
    outcome = when(col("started_as") == vote_order(), "unchanged").when(
        col("was_there"), "updated"
    )
    return latest_votes.withColumn("outcome", outcome.otherwise("inserted")).drop(
        "was_there", "started_as"
    )


CURRENT_VOTES = KeyedTable("current_votes", "user_id", _merge_latest_votes)


def start_current_votes(commit: Commit, votes: DataFrame) -> None:
    """Initialize the table with the latest valid vote per user and film."""
    CURRENT_VOTES.start(
        commit,
        latest_per_pair(votes.filter(is_valid_vote())).withColumn(
            "outcome", lit("unchanged")
        ),
    )


def merge_current_votes(commit: Commit, votes: DataFrame) -> None:
    """Upsert a batch's valid votes into the current votes table and quarantine the invalid ones."""
    run_concurrently(
        commit.spark,
        lambda: CURRENT_VOTES.merge(
            commit, votes.filter(is_valid_vote()).withColumn("outcome", lit("inserted"))
        ),
        lambda: commit.append(
            INVALID_VOTES, votes.filter(~is_valid_vote().eqNullSafe(True))
        ),
    )


def _replay_feed_batches(
    spark: SparkSession, data_dir: str
) -> list[tuple[str, DataFrame]]:
    return replay_batches(
        read_table(spark, data_dir, "rating_feed"), day_number("received_at")
    )


def histogram_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored histogram after merging the rating feed batch by batch."""
    store = FolderStore.scratch(spark, "histogram")
    store.apply_once(
        "start", HISTOGRAM.start, vote_histogram(read_table(spark, data_dir, "ratings"))
    )
    for batch_id, votes in _replay_feed_batches(spark, data_dir):
        store.apply_once(batch_id, merge_into_histogram, votes)
    return HISTOGRAM.read(store.snapshot())


def votes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating per user and film after upserting new, changed and late-arriving votes."""
    store = FolderStore.scratch(spark, "current-votes")
    store.apply_once(
        "start", start_current_votes, read_table(spark, data_dir, "ratings")
    )
    for batch_id, votes in _replay_feed_batches(spark, data_dir):
        store.apply_once(batch_id, merge_current_votes, votes)
    return CURRENT_VOTES.read(store.snapshot())
