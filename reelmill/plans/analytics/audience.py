"""Per-film audience size, vote trends over time and audience overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    least,
    lit,
    trunc,
    when,
)

from reelmill.functions.dates import epoch_to_date
from reelmill.functions.votes import MIN_LIKED_RATING, is_valid_vote
from reelmill.operators.joins import join_lookup, measure
from reelmill.operators.overlap import nearest_by_overlap
from reelmill.plans.movies.table import load_unique_films
from reelmill.plans.ratings.votes import ratings_latest_votes
from reelmill.sources.tables import read_table
from reelmill.workspace import stage

# With 2^14 registers a sketch's standard error is 0.8%, and it is exact for small audiences.
_HLL_LG_CONFIG_K = 14

# Tracking this many films bounds the sketch's count error at 0.04% of all votes.
_MAX_TRACKED_FILMS = 10_000


def votes_by_month(votes: DataFrame) -> DataFrame:
    """Aggregate valid votes by film and calendar month. The window runs over monthly rows, not individual votes."""
    month = trunc(epoch_to_date(col("rated_epoch")), "month").alias("month_start")
    by_month = votes.filter(is_valid_vote()).groupBy("movie_id", month)
    month_window = Window.partitionBy("movie_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return by_month.agg(
        count("*").alias("votes"), avg("rating").alias("mean_rating")
    ).withColumns(
        {
            "previous_votes": when(
                is_consecutive, lag("votes").over(month_window)
            ).otherwise(0),
            "total_votes": F.sum("votes").over(
                month_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def early_response(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Count valid votes per film with a release date: before release, in the first 30 and 365 days, and in total."""
    release_dates = measure(
        films.filter("release_date IS NOT NULL").select("kaggle_id", "release_date")
    )
    valid_votes = votes.filter(is_valid_vote()).withColumnRenamed(
        "movie_id", "kaggle_id"
    )
    votes_with_age = join_lookup(valid_votes, release_dates, "kaggle_id").withColumn(
        "age", datediff(epoch_to_date(col("rated_epoch")), "release_date")
    )
    count_exprs = {
        "votes_before": "count_if(age < 0)",
        "votes_30": "count_if(age BETWEEN 0 AND 29)",
        "votes_365": "count_if(age BETWEEN 0 AND 364)",
        "votes_total": "count(*)",
    }
    vote_stats = votes_with_age.groupBy("kaggle_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.expr("avg(rating) FILTER (WHERE age BETWEEN 0 AND 364) AS mean_rating_365"),
    )
    return release_dates.table.join(vote_stats, "kaggle_id", "left").fillna(
        0, list(count_exprs)
    )


def estimated_voters(votes: DataFrame) -> DataFrame:
    """Count votes and estimate distinct voters per film. Tasks shuffle HyperLogLog sketches instead of user ids."""
    by_film = votes.dropna(subset=["movie_id", "user_id"]).groupBy("movie_id")
    approx_voters = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K))
    return by_film.agg(
        count("*").alias("votes"), least(approx_voters, count("*")).alias("voters")
    )


def most_voted(
    votes: DataFrame, min_share: float = 0.0015, fan_in: int = 1024
) -> DataFrame:
    """Return films with an estimated vote share of at least `min_share`, using one frequent-items sketch per task.

    The sketches are merged in groups of `fan_in` first, so that no task has to read them all.
    """
    tagged_votes = votes.filter("movie_id IS NOT NULL").withColumn(
        "tasks", F.expr(f"spark_partition_id() div {fan_in}")
    )
    partial_sketches = tagged_votes.groupBy("tasks").agg(
        F.expr(f"approx_top_k_accumulate(movie_id, {_MAX_TRACKED_FILMS}) AS sketch"),
        F.expr("count(*) AS votes"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    top_k = partial_sketches.groupBy(lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_FILMS}), {_MAX_TRACKED_FILMS}) AS films"
        ),
        F.expr("sum(votes) AS total_votes"),
    )
    estimates = top_k.selectExpr(
        "inline(films) AS (movie_id, estimated_votes)", "total_votes"
    )
    return estimates.filter(col("estimated_votes") >= min_share * col("total_votes"))


def films_with_shared_fans(
    latest_votes: DataFrame, top_n: int = 10, min_shared_fans: int = 3
) -> DataFrame:
    """Find each film's nearest neighbours by Jaccard similarity of fans. Expects one vote per user and film."""
    fans = stage(
        latest_votes.filter(col("rating") >= MIN_LIKED_RATING).select(
            "user_id", "movie_id"
        )
    )
    nearest = nearest_by_overlap(fans, "movie_id", "user_id", top_n, min_shared_fans)
    return nearest.toDF(
        "movie_id", "other_movie_id", "place", "shared_fans", "similarity"
    )


def monthly_vote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's monthly and cumulative vote counts."""
    return votes_by_month(read_table(spark, data_dir, "ratings"))


def early_vote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's vote metrics around its release date."""
    return early_response(
        load_unique_films(spark, data_dir, "release_date"),
        read_table(spark, data_dir, "ratings"),
    )


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct voters per film across the ratings history and the feed."""
    history = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    return estimated_voters(history.union(feed.select(*history.columns)))


def approx_most_voted_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: films whose large share of votes skews aggregations and joins."""
    return most_voted(read_table(spark, data_dir, "ratings"))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten films with the highest fan overlap for each film."""
    return films_with_shared_fans(ratings_latest_votes(spark, data_dir))
