"""Budget and revenue percentiles, and popular low-budget films."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    map_from_arrays,
    percentile_approx,
    year,
)

from reelmill.functions.dates import decade_of
from reelmill.functions.expressions import constant_array
from reelmill.operators.ordering import with_rank
from reelmill.plans.movies.table import load_unique_films
from reelmill.workspace import checkpoint

LOW_BUDGET_DOLLARS = 5_000_000
PERCENTILES = (10, 25, 50, 75, 90)


def is_low_budget() -> Column:
    """Return whether `budget` is known (positive) and at most `LOW_BUDGET_DOLLARS`."""
    return expr(f"budget > 0 AND budget <= {LOW_BUDGET_DOLLARS}")


def is_in_top_quartile() -> Column:
    """Return whether a row from `with_year_rank` is in the top popularity quartile of its release year."""
    return expr("4 * (year_rank - 1) < year_films")


def with_year_rank(films: DataFrame) -> DataFrame:
    """Add `release_year`, `year_rank` and `year_films`, dropping films without a release date or popularity."""
    complete = films.dropna(subset=["release_date", "popularity"])
    films_with_year = checkpoint(
        complete.withColumn("release_year", year("release_date"))
    )
    # Safe to broadcast: years have four digits, so there are fewer than 10,000 rows.
    year_counts = broadcast(
        films_with_year.groupBy("release_year").agg(count("*").alias("year_films"))
    )
    return with_rank(films_with_year, "popularity", "year_rank", ["release_year"]).join(
        year_counts, "release_year"
    )


def select_popular_low_budget_films(films: DataFrame) -> DataFrame:
    """Return low-budget films in the top popularity quartile of their release year."""
    hits = with_year_rank(films).filter(is_low_budget() & is_in_top_quartile())
    return hits.selectExpr(
        "kaggle_id",
        "title",
        "release_year",
        "budget",
        "popularity",
        "year_rank",
        "year_films",
        "if(revenue > 0, revenue / budget, NULL) AS return_multiple",
    )


def compute_money_percentiles(films: DataFrame) -> DataFrame:
    """Estimate budget and revenue percentiles per decade, using mergeable sketches with a rank error of 0.1%."""
    amounts = films.select(
        decade_of(col("release_date")).alias("decade"),
        expr("stack(2, 'budget', budget, 'revenue', revenue) AS (metric, amount)"),
    ).filter("amount > 0 AND decade IS NOT NULL")
    estimates = percentile_approx(
        "amount", [percentile / 100 for percentile in PERCENTILES], accuracy=1000
    )
    decade_stats = amounts.groupBy("metric", "decade").agg(
        count("*").alias("films"), estimates.alias("estimates")
    )
    exploded = decade_stats.select(
        "*", explode(map_from_arrays(constant_array(PERCENTILES, "int"), "estimates"))
    )
    return exploded.selectExpr(
        "metric", "decade", "key AS percentile", "films", "value AS estimate"
    )


def low_budget_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popular low-budget films with their revenue-to-budget ratio."""
    films = load_unique_films(
        spark, data_dir, "title", "release_date", "budget", "revenue", "popularity"
    )
    return select_popular_low_budget_films(films)


def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate budget and revenue percentiles per decade."""
    return compute_money_percentiles(
        load_unique_films(spark, data_dir, "release_date", "budget", "revenue")
    )
