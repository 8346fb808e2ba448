"""Baseline rating model: the global mean plus a film bias and a user bias (the offsets)."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    sqrt,
    zeroifnull,
)

from reelmill.functions.votes import RATING_SCALE
from reelmill.operators.joins import SizedTable, join_lookup, measure
from reelmill.operators.partitioning import estimate_num_partitions
from reelmill.plans.models.evaluation import (
    STABLE_DIGITS,
    EvaluationResult,
    evaluate_predictions,
)
from reelmill.plans.ratings.votes import ratings_latest_votes
from reelmill.workspace import (
    joining_in_buckets,
    stage,
    stage_by,
    stage_in_blocks,
    stage_with_totals,
)

HELD_OUT_FROM = datetime(2023, 1, 1, tzinfo=UTC)

_SWEEPS_PER_CHECKPOINT = 4

# A task keeps only per-film and per-user state in memory, so it can process this many times the usual row count.
_VOTES_PER_HELD_ROW = 12


def _join_offsets(votes: DataFrame, offsets: SizedTable, name: str) -> DataFrame:
    """Left-join offsets to votes, using 0 for unseen keys. Votes are not shuffled if the offsets can be broadcast."""
    key = offsets.table.columns[0]
    lookup = offsets.with_table(offsets.table.selectExpr(key, f"offset AS {name}"))
    return join_lookup(votes, lookup, key, "left").withColumn(name, zeroifnull(name))


def _join_in_block(votes: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    return votes.join(offsets.hint("shuffle_hash"), ["block", key])


def fit_offsets(
    votes: DataFrame, mean: float, sweeps: int, film_damping: float, user_damping: float
) -> tuple[SizedTable, DataFrame]:
    """Fit film and user offsets by alternating least squares, starting from user offsets of 0.

    Returns `offset`, `votes` and `mean_rating` per film, and `offset` per user.

    Damping is a pseudo-count of zero-offset votes. `votes` must have one row per user and film, and should
    be materialized. It is shuffled once into large blocks partitioned by user, so user offsets are updated
    locally. Each iteration thus shuffles only one offset and one sum per film and block, regardless of skew.
    """
    num_blocks = estimate_num_partitions(votes, votes.count() / _VOTES_PER_HELD_ROW)
    block_votes = stage_in_blocks(
        votes.select("user_id", "movie_id", "rating"), "user_id", num_blocks
    )
    block_stats = block_votes.groupBy("block", "movie_id").agg(
        count("*").alias("votes"), F.sum("rating").alias("stars")
    )
    film_totals = block_stats.groupBy("movie_id").agg(
        F.sum("votes").alias("votes"),
        F.sum("stars").alias("stars"),
        collect_list("block").alias("blocks"),
    )
    film_stats = stage_by(film_totals, "movie_id")

    residual_sum = F.sum(col("rating") - mean - col("offset"))
    user_offset = (residual_sum / (count("*") + user_damping)).alias("offset")
    film_weight = col("votes") + film_damping
    films = film_stats.withColumn(
        "offset", (col("stars") - col("votes") * mean) / film_weight
    )
    with joining_in_buckets(votes.sparkSession):
        for iteration in range(1, sweeps):
            block_offsets = films.select(
                "movie_id", "offset", explode("blocks").alias("block")
            ).repartition(num_blocks, "block")
            users = (
                _join_in_block(block_votes, block_offsets, "movie_id")
                .groupBy("block", "user_id")
                .agg(user_offset)
            )
            residuals = (
                _join_in_block(block_votes, users, "user_id")
                .groupBy("movie_id")
                .agg(residual_sum.alias("rest"))
            )
            if iteration % _SWEEPS_PER_CHECKPOINT == 0:
                residuals = stage(residuals)
            films = film_stats.join(
                residuals.hint("shuffle_hash"), "movie_id"
            ).withColumn("offset", col("rest") / film_weight)
        film_offsets = measure(
            films.selectExpr(
                "movie_id", "offset", "votes", "stars / votes AS mean_rating"
            )
        )
    return film_offsets, join_lookup(votes, film_offsets, "movie_id").groupBy(
        "user_id"
    ).agg(user_offset)


def compute_bias_adjusted_ratings(
    latest_votes: DataFrame,
    sweeps: int = 10,
    film_damping: float = 25,
    user_damping: float = 10,
) -> DataFrame:
    """Return each film's raw mean rating and its rating adjusted for user bias."""
    votes, stats = stage_with_totals(
        latest_votes.select("user_id", "movie_id", "rating"),
        mean=expr("zeroifnull(avg(rating))"),
    )
    film_offsets, _ = fit_offsets(
        votes, stats["mean"], sweeps, film_damping, user_damping
    )
    adjusted_rating = (col("offset") + stats["mean"]).alias("adjusted_rating")
    return film_offsets.table.select(
        "movie_id", "votes", "mean_rating", adjusted_rating
    )


def predict_ratings(
    latest_votes: DataFrame, held_out_from: datetime = HELD_OUT_FROM
) -> EvaluationResult:
    """Predict holdout ratings from offsets fitted on votes cast before `held_out_from`."""
    is_train = col("rated_epoch") < int(held_out_from.timestamp())
    min_rating = RATING_SCALE[0]
    max_rating = RATING_SCALE[-1]
    votes, train_stats = stage_with_totals(
        latest_votes.select(
            "user_id", "movie_id", "rating", is_train.alias("is_earlier")
        ),
        mean=expr(
            f"coalesce(avg(if(is_earlier, rating, NULL)), {(min_rating + max_rating) / 2}D)"
        ),
    )
    films, users = fit_offsets(
        votes.filter("is_earlier"),
        train_stats["mean"],
        sweeps=2,
        film_damping=4,
        user_damping=2.5,
    )
    holdout = _join_offsets(
        _join_offsets(votes.filter("NOT is_earlier"), films, "film_offset"),
        measure(users),
        "user_offset",
    )
    prediction_sql = f"least(greatest({train_stats['mean']!r}D + film_offset + user_offset, {min_rating}D), {max_rating}D)"
    return evaluate_predictions(
        "rating model",
        holdout.selectExpr(
            "user_id",
            "movie_id",
            "rating",
            f"round({prediction_sql}, {STABLE_DIGITS}) AS predicted_rating",
        ),
        error=expr("sqrt(avg(pow(rating - predicted_rating, 2)))"),
        baseline_error=sqrt(avg((col("rating") - train_stats["mean"]) ** 2)),
    )


def rating_bias_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film ratings adjusted for users who consistently rate high or low."""
    return compute_bias_adjusted_ratings(ratings_latest_votes(spark, data_dir))


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted ratings for recent votes."""
    return predict_ratings(ratings_latest_votes(spark, data_dir)).predictions
