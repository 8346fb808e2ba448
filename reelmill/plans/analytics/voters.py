"""Per-user voting profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from reelmill.functions.dates import epoch_to_date
from reelmill.functions.votes import MIN_LIKED_RATING
from reelmill.operators.joins import join_lookup, measure
from reelmill.operators.ordering import top_per_group
from reelmill.plans.analytics.budgets import is_low_budget
from reelmill.plans.analytics.genres import explode_attributes
from reelmill.plans.movies.table import load_unique_films
from reelmill.plans.ratings.votes import ratings_latest_votes
from reelmill.workspace import checkpoint, run_concurrently, stage


def _get_favourite_genres(latest_votes: DataFrame, films: DataFrame) -> DataFrame:
    genres = measure(
        explode_attributes(films, ["genres"]).selectExpr(
            "kaggle_id AS movie_id", "label AS favourite_genre"
        )
    )
    liked_genres = join_lookup(
        latest_votes.filter(col("rating") >= MIN_LIKED_RATING), genres, "movie_id"
    )
    like_counts = liked_genres.groupBy("user_id", "favourite_genre").count()
    return top_per_group(
        like_counts, ["user_id"], [desc("count"), "favourite_genre"], 1
    ).drop("count", "place")


def profile_voters(latest_votes: DataFrame, films: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating, interest in low-budget films and favourite genre.

    `latest_votes` must have one vote per user and film. `crowd_rating` is the mean rating that other users
    gave the same films. It is derived from per-film totals to avoid a self-join on votes.
    """
    latest_votes, films = run_concurrently(
        latest_votes.sparkSession,
        lambda: stage(latest_votes),
        lambda: checkpoint(films),
    )
    film_totals = latest_votes.groupBy("movie_id").agg(
        count("*").alias("voters"), F.sum("rating").alias("stars")
    )
    budget_flags = films.select(
        col("kaggle_id").alias("movie_id"),
        is_low_budget().eqNullSafe(True).alias("is_low"),
    )
    enriched_votes = join_lookup(
        latest_votes,
        measure(film_totals.join(budget_flags, "movie_id", "left")),
        "movie_id",
    )
    profiles = enriched_votes.groupBy("user_id").agg(
        count("*").alias("films"),
        avg("rating").alias("mean_rating"),
        epoch_to_date(F.max("rated_epoch")).alias("last_rated_on"),
        expr("avg(try_divide(stars - rating, voters - 1)) AS crowd_rating"),
        count("is_low").alias("published_films"),
        count_if("is_low").alias("low_budget_films"),
    )
    return profiles.join(_get_favourite_genres(latest_votes, films), "user_id", "left")


def voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter's activity, mean rating, favourite genre and interest in low-budget films."""
    return profile_voters(
        ratings_latest_votes(spark, data_dir),
        load_unique_films(spark, data_dir, "budget", "genres"),
    )
