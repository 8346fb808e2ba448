"""Cast and crew analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, try_divide, zeroifnull

from reelmill.functions.text import strip_citations, trim_white_space
from reelmill.operators.columns import unpivot_columns, with_computed_once
from reelmill.operators.graphs import bipartite_rank
from reelmill.operators.joins import join_lookup
from reelmill.plans.movies.table import load_unique_films
from reelmill.workspace import checkpoint

CREDITS = (
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)


def person_name(credit: Column) -> Column:
    """Strip citations and surrounding whitespace from a credited name. Names differing in case or notes stay distinct."""
    return trim_white_space(strip_citations(credit))


def explode_credits(
    films: DataFrame, credit_columns: Sequence[str] = CREDITS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per film, credit and person, with the person's first list position and the `keep` columns."""
    keys = ["kaggle_id", *keep]
    names = unpivot_columns(films, keys, credit_columns, "credit", "names").selectExpr(
        *keys, "credit", "posexplode(names)"
    )
    people = with_computed_once(names, "person", person_name(col("col"))).filter(
        "person <> ''"
    )
    return people.groupBy(*keys, "credit", "person").agg(
        expr("min(pos) + 1 AS billing")
    )


def compute_track_records(films: DataFrame) -> DataFrame:
    """For each dated film and director, compute metrics over that director's strictly earlier films.

    Films are pre-aggregated by director and release date, so each window partition has at most one
    row per calendar day, regardless of how many films a director has.
    """
    film_columns = ["release_date", "popularity", "revenue"]
    director_films = checkpoint(
        explode_credits(
            films.filter("release_date IS NOT NULL"), ["director"], film_columns
        )
    )
    daily_stats = director_films.groupBy("person", "release_date").agg(
        expr("count(*) AS films"),
        expr("count(popularity) AS measured"),
        expr("sum(popularity) AS popularity"),
        expr("max(revenue) FILTER (WHERE revenue > 0) AS revenue"),
    )
    window = (
        Window.partitionBy("person")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = daily_stats.select(
        "person",
        "release_date",
        zeroifnull(F.sum("films").over(window)).alias("prior_films"),
        try_divide(
            F.sum("popularity").over(window), F.sum("measured").over(window)
        ).alias("prior_mean_popularity"),
        F.max("revenue").over(window).alias("prior_best_revenue"),
        datediff("release_date", F.max("release_date").over(window)).alias(
            "days_since_previous"
        ),
    )
    joined = join_lookup(
        director_films.select("kaggle_id", "person", "release_date"),
        prior_stats,
        ["person", "release_date"],
    )
    return joined.select("kaggle_id", *prior_stats.drop("release_date").columns)


def compute_pagerank(films: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each person's PageRank in the bipartite graph of people and films."""
    edges = explode_credits(films).select("person", "kaggle_id").distinct()
    return bipartite_rank(edges, "person", "kaggle_id", iterations).toDF(
        "person", "films", "score"
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits as one row per film, role and person."""
    return explode_credits(load_unique_films(spark, data_dir, *CREDITS))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's prior performance as of each film's release date."""
    return compute_track_records(
        load_unique_films(
            spark, data_dir, "director", "release_date", "popularity", "revenue"
        )
    )


def people_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cast and crew by PageRank in the collaboration graph."""
    return compute_pagerank(load_unique_films(spark, data_dir, *CREDITS))
