"""Data quality and late-arrival reports for the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from reelmill.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    is_valid_epoch,
)
from reelmill.functions.votes import arrival_delay, is_on_scale
from reelmill.operators.aggregates import totals_as_rows
from reelmill.schemas import VOTE_COLUMNS
from reelmill.sources.tables import read_table


def count_quality_issues(votes: DataFrame) -> DataFrame:
    """Count nulls, invalid values and duplicates. Only the duplicate counts require shuffling the votes."""
    row_metrics = {
        "all_rows": count("*"),
        "no_user": expr("count_if(user_id IS NULL)"),
        "no_movie": expr("count_if(movie_id IS NULL)"),
        "no_rating": expr("count_if(rating IS NULL)"),
        "no_time": expr("count_if(rated_epoch IS NULL)"),
        "off_scale": count_if(~is_on_scale()),
        "bad_time": count_if(~is_valid_epoch(col("rated_epoch"))),
    }
    pair_counts = (
        votes.groupBy(*VOTE_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .groupBy("user_id", "movie_id")
        .agg(expr("sum(copies) AS votes"), expr("count(*) AS different"))
    )
    duplicate_metrics = {
        "exact_repeats": expr("sum(votes - different)"),
        "repeat_votes": expr(
            "sum(votes - 1) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"
        ),
    }
    return totals_as_rows(votes, row_metrics, "finding").union(
        totals_as_rows(pair_counts, duplicate_metrics, "finding")
    )


def summarize_lateness_by_day(feed: DataFrame) -> DataFrame:
    """Count the votes received each day, bucketed by the delay between event time and arrival time."""
    delays = feed.select(
        expr("date(received_at) AS received_on"), arrival_delay().alias("delay")
    )
    delay = col("delay")
    buckets = {
        "untimed": delay.isNull(),
        "ahead": delay < 0,
        "within_hour": delay.between(0, SECONDS_PER_HOUR),
        "within_day": delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY),
        "within_week": delay.between(SECONDS_PER_DAY + 1, SECONDS_PER_WEEK),
        "over_week": delay > SECONDS_PER_WEEK,
    }
    return delays.groupBy("received_on").agg(
        count("*").alias("arrivals"),
        *(count_if(condition).alias(name) for name, condition in buckets.items()),
        F.max(delay).alias("max_delay_seconds"),
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, invalid values and duplicates in the ratings."""
    return count_quality_issues(read_table(spark, data_dir, "ratings"))


def late_votes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vote arrival delays, which determine the lookback window a daily update needs."""
    return summarize_lateness_by_day(read_table(spark, data_dir, "rating_feed"))
