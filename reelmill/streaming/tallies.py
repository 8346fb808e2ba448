"""Streaming aggregations over the vote feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.dates import SECONDS_PER_WEEK, epoch_to_date, epoch_to_timestamp
from reelmill.functions.votes import arrival_delay, is_counted_vote, is_valid_vote
from reelmill.operators.aggregates import dedupe_keep_last
from reelmill.operators.ordering import top_per_group
from reelmill.plans.analytics.budgets import is_low_budget
from reelmill.plans.movies.table import load_unique_films
from reelmill.plans.ratings.histograms import COUNT_COLUMNS, level_counts
from reelmill.sinks.folder import Commit, FolderStore, Snapshot
from reelmill.sinks.keyed import KeyedTable
from reelmill.streaming.runner import backfill_feed, start_stream
from reelmill.workspace import checkpoint, run_concurrently

VOTES_QUARANTINE = "votes_set_aside"
TRENDING_DAYS, TRENDING_PLACES = 7, 10


def _keep_latest_histograms(rows: DataFrame) -> DataFrame:
    return dedupe_keep_last(rows, ["movie_id"], [expr(" + ".join(COUNT_COLUMNS))])


def _sum_film_totals(rows: DataFrame) -> DataFrame:
    """Aggregate totals per film, keeping the title and budget from its latest batch."""
    totals = {
        "votes": F.sum("votes"),
        "stars": F.sum("stars"),
        "last_epoch": F.max("last_epoch"),
    }
    return dedupe_keep_last(rows, ["kaggle_id"], ["version"], **totals)


def _sum_daily_votes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id", "vote_day").agg(
        expr("sum(votes) AS votes"), expr("sum(stars) AS stars")
    )


def _sum_daily_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("received_on", "movie_id").agg(expr("sum(votes) AS votes"))


def _rank_windows(counts: DataFrame) -> DataFrame:
    ranked = top_per_group(
        counts, ["window_start"], [desc("votes"), "movie_id"], TRENDING_PLACES
    )
    return ranked.select("window_start", "place", "movie_id", "votes")


def _merge_rankings(rows: DataFrame) -> DataFrame:
    return _rank_windows(
        rows.groupBy("window_start", "movie_id").agg(expr("max(votes) AS votes"))
    )


# Counts increase monotonically, so the larger of two stored totals is the more recent.
LIVE_HISTOGRAM = KeyedTable("live_histogram", "movie_id", _keep_latest_histograms)
TRENDING = KeyedTable("trending_films", "window_start", _merge_rankings)

LOW_BUDGET_TOTALS = KeyedTable("low_budget_tally", "kaggle_id", _sum_film_totals)
DAILY_VOTES = KeyedTable("daily_votes", "movie_id", _sum_daily_votes)
DAILY_ARRIVALS = KeyedTable("daily_arrivals", "received_on", _sum_daily_arrivals)


def keep_histogram(
    feed: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a running rating histogram for each film. The streaming state holds one row per film."""
    grouped = feed.filter(is_counted_vote()).groupBy("movie_id")
    histogram = grouped.agg(
        *level_counts(), F.max("received_at").alias("last_received_at")
    )
    return start_stream(
        histogram,
        store,
        LIVE_HISTOGRAM.name,
        partial(LIVE_HISTOGRAM.merge, combined=True),
        every,
    )


def tally_low_budget_films(
    feed: DataFrame, store: FolderStore, films: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running vote totals for low-budget films. `films` must have one row per `kaggle_id`.

    Each batch is aggregated before the join, which reduces a hot key to one row. Totals are kept in
    the stored table because a join may skip partitions, leaving their streaming state uncommitted.
    """
    low_budget_films = films.filter(is_low_budget()).select(
        "kaggle_id", "title", "budget"
    )

    def write_batch(commit: Commit, votes: DataFrame) -> None:
        totals = votes.groupBy(col("movie_id").alias("kaggle_id")).agg(
            expr("count(*) AS votes"),
            expr("sum(rating) AS stars"),
            expr("max(rated_epoch) AS last_epoch"),
        )
        low_budget_totals = low_budget_films.join(totals, "kaggle_id").withColumn(
            "version", lit(commit.version)
        )
        LOW_BUDGET_TOTALS.merge(commit, low_budget_totals, combined=True)

    return start_stream(
        feed.filter(is_valid_vote()), store, LOW_BUDGET_TOTALS.name, write_batch, every
    )


def low_budget_tally(snapshot: Snapshot) -> DataFrame:
    """Read the stored low-budget totals with each film's mean rating and latest vote timestamp."""
    return LOW_BUDGET_TOTALS.read(snapshot).select(
        "kaggle_id",
        "title",
        "budget",
        "votes",
        expr("stars / votes AS mean_rating"),
        epoch_to_timestamp(col("last_epoch")).alias("last_rated_at"),
    )


def count_daily_votes(
    feed: DataFrame,
    store: FolderStore,
    every: str | None = None,
    most_delay: int = SECONDS_PER_WEEK,
) -> StreamingQuery:
    """Count votes per film and vote date, routing invalid and overly late votes to `VOTES_QUARANTINE`.

    Lateness is computed from each vote's event time and arrival time. A watermark would make it
    depend on arrival order and would silently drop rows.
    """

    def write_batch(commit: Commit, votes: DataFrame) -> None:
        valid_df = votes.filter("reason IS NULL").withColumn(
            "vote_day", epoch_to_date(col("rated_epoch"))
        )
        increments = valid_df.selectExpr(
            "movie_id", "vote_day", "1 AS votes", "rating AS stars"
        )
        run_concurrently(
            commit.spark,
            lambda: DAILY_VOTES.merge(commit, increments),
            lambda: commit.append(VOTES_QUARANTINE, votes.filter("reason IS NOT NULL")),
        )

    reason = when(
        is_valid_vote(), when(arrival_delay() > most_delay, "too_late")
    ).otherwise("invalid")
    return start_stream(
        feed.withColumn("reason", reason), store, DAILY_VOTES.name, write_batch, every
    )


def daily_votes(snapshot: Snapshot) -> DataFrame:
    """Read the stored vote counts per film and day, with the mean rating."""
    return DAILY_VOTES.read(snapshot).selectExpr(
        "movie_id", "vote_day", "votes", "stars / votes AS mean_rating"
    )


def _aggregate_affected_windows(commit: Commit) -> DataFrame:
    """Sum votes per film for each sliding window that overlaps the date range of the batch just merged."""
    max_offset = TRENDING_DAYS - 1
    day = col("received_on")
    bounds = (
        DAILY_ARRIVALS.changes(commit)
        .agg(unix_date(F.min(day)) - max_offset, unix_date(F.max(day)))
        .first()
    )
    first_window, last_window = (date_from_unix_date(lit(bound)) for bound in bounds)
    return (
        DAILY_ARRIVALS.read(
            commit, only=day.between(first_window, last_window + max_offset)
        )
        .withColumn("days_before", explode(sequence(lit(0), lit(max_offset))))
        .withColumn("window_start", date_sub(day, "days_before"))
        .filter(col("window_start").between(first_window, last_window))
        .groupBy("window_start", "movie_id")
        .agg(F.sum("votes").alias("votes"))
    )


def rank_trending_films(
    feed: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the most-voted films per 7-day sliding window. Each batch re-ranks only the affected windows."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        DAILY_ARRIVALS.merge(commit, batch_df)
        TRENDING.merge(
            commit, _rank_windows(_aggregate_affected_windows(commit)), combined=True
        )

    arrivals = feed.filter(is_valid_vote()).selectExpr(
        "date(received_at) AS received_on", "movie_id", "1 AS votes"
    )
    return start_stream(arrivals, store, TRENDING.name, write_batch, every)


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and return the final rating histogram per film."""
    return LIVE_HISTOGRAM.read(backfill_feed(spark, data_dir, keep_histogram))


def stream_low_budget_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and return the final vote totals for low-budget films."""
    films = checkpoint(load_unique_films(spark, data_dir, "title", "budget"))
    return low_budget_tally(
        backfill_feed(spark, data_dir, partial(tally_low_budget_films, films=films))
    )


def stream_daily_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and return vote counts per film and day, excluding votes more than a week late."""
    return daily_votes(backfill_feed(spark, data_dir, count_daily_votes))


def stream_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and return the ten most-voted films per 7-day sliding window."""
    return TRENDING.read(backfill_feed(spark, data_dir, rank_trending_films))
