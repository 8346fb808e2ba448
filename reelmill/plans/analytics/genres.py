"""Analytics on genres and the catalog's other multi-valued attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
)

from reelmill.functions.dates import decade_of
from reelmill.functions.votes import is_counted_vote
from reelmill.operators.columns import unpivot_columns
from reelmill.operators.ordering import top_per_group
from reelmill.plans.analytics.budgets import is_low_budget
from reelmill.plans.movies.table import load_unique_films
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint_with_totals

ATTRIBUTES = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# Names are single-quoted, or double-quoted if they contain an apostrophe.
_QUOTED_NAME = """'name': ('[^']*'|"[^"]*")"""


def extract_names(text: Column) -> Column:
    """Extract the names, in order, from a stringified list such as `[{'id': 301, 'name': 'Drama'}]`."""
    quoted_names = regexp_extract_all(text, lit(_QUOTED_NAME), 1)
    return transform(quoted_names, lambda name: name.substr(lit(2), length(name) - 2))


def extract_distinct_names(text: Column) -> Column:
    return array_remove(array_distinct(extract_names(text)), "")


def explode_attributes(
    films: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per film, attribute and label, with the label's first position in its list (1-based)."""
    unpivoted = unpivot_columns(films, ["kaggle_id"], attributes, "attribute", "text")
    exploded_names = posexplode(extract_names(col("text"))).alias("position", "label")
    labels = unpivoted.select("kaggle_id", "attribute", exploded_names).filter(
        "label <> ''"
    )
    return labels.groupBy("kaggle_id", "attribute", "label").agg(
        expr("min(position) + 1 AS list_no")
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    by_film = votes.filter(is_counted_vote()).groupBy(
        col("movie_id").alias("kaggle_id")
    )
    return by_film.agg(count("*").alias("votes"), F.sum("rating").alias("stars"))


def _explode_genres(films: DataFrame) -> DataFrame:
    return films.withColumn("genre", explode(extract_distinct_names(col("genres"))))


def summarize_genres_by_decade(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Aggregate dated films by genre and decade, counting each once per genre. Means exclude unknown amounts."""
    dated_films = films.filter("release_date IS NOT NULL").join(
        _aggregate_votes(votes), "kaggle_id", "left"
    )
    return (
        _explode_genres(dated_films)
        .groupBy("genre", decade_of(col("release_date")).alias("decade"))
        .agg(
            count("*").alias("films"),
            count_if(is_low_budget()).alias("low_budget_films"),
            expr("avg(budget) FILTER (WHERE budget > 0) AS mean_budget"),
            expr("avg(revenue) FILTER (WHERE revenue > 0) AS mean_revenue"),
            expr("zeroifnull(sum(votes)) AS votes"),
            expr("sum(stars) / sum(votes) AS mean_rating"),
        )
    )


def rank_films_per_genre(
    films: DataFrame, votes: DataFrame, top_n: int = 10, prior_votes: int = 25
) -> DataFrame:
    """Rank films per genre by Bayesian average rating, adding `prior_votes` votes at the global mean to each film."""
    vote_stats, totals = checkpoint_with_totals(
        _aggregate_votes(votes), mean=expr("zeroifnull(sum(stars) / sum(votes))")
    )
    score = (col("stars") + prior_votes * totals["mean"]) / (col("votes") + prior_votes)
    scored = _explode_genres(
        films.join(vote_stats, "kaggle_id").withColumn("score", score)
    )
    ranked = top_per_group(scored, ["genre"], [desc("score"), "kaggle_id"], top_n)
    return ranked.select("genre", "place", "kaggle_id", "title", "votes", "score")


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres, companies, countries and languages in long format."""
    return explode_attributes(load_unique_films(spark, data_dir, *ATTRIBUTES))


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize film counts, budgets, revenue and ratings by genre and decade."""
    films = load_unique_films(
        spark, data_dir, "genres", "release_date", "budget", "revenue"
    )
    return summarize_genres_by_decade(films, read_table(spark, data_dir, "ratings"))


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated films per genre, smoothing the mean ratings of films with few votes."""
    films = load_unique_films(spark, data_dir, "genres", "title")
    return rank_films_per_genre(films, read_table(spark, data_dir, "ratings"))
