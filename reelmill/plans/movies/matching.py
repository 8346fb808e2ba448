"""Reports on rows dropped when joining the sources on IMDb id, and the stage that drops them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    sequence,
    trim,
    year,
)

from reelmill.functions.votes import is_counted_vote
from reelmill.operators.aggregates import totals_as_rows
from reelmill.operators.columns import is_date_conflict
from reelmill.operators.joins import join_lookup, join_many_to_many
from reelmill.plans.catalog.entries import catalog_clean, clean_catalog
from reelmill.plans.movies.table import (
    FALSE_MATCH_RULE,
    load_cleaned_sources,
    match_sources,
)
from reelmill.plans.wiki.films import clean_wiki, verdict, wiki_first_per_film
from reelmill.sources.scrape import parse_records
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint, run_concurrently


def compute_title_id_coverage(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each IMDb id as present in the scrape, the catalog or both."""
    wiki_ids = wiki.filter("imdb_id IS NOT NULL").select("imdb_id", "record_no")
    catalog_counts = (
        catalog.filter("imdb_id IS NOT NULL")
        .groupBy("imdb_id")
        .agg(expr("count(*) AS entries"))
    )
    return wiki_ids.join(catalog_counts, "imdb_id", "full").selectExpr(
        "imdb_id",
        "record_no",
        "zeroifnull(entries) AS catalog_rows",
        """CASE WHEN entries IS NULL THEN 'wiki_only'
                WHEN record_no IS NULL THEN 'catalog_only'
                ELSE 'both' END AS status""",
    )


def find_false_matches(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the IMDb id matches that `reconcile` drops because of conflicting release dates."""
    conflicts = match_sources(wiki, catalog).filter(
        is_date_conflict(**FALSE_MATCH_RULE)
    )
    return conflicts.selectExpr(
        "row_no",
        "record_no",
        "imdb_id",
        "title_wiki AS wiki_title",
        "title AS catalog_title",
        "release_date_wiki AS wiki_date",
        "release_date AS catalog_date",
    )


def title_key(title: Column) -> Column:
    """Normalize a title to lowercase letters and digits, stripping any `(film)` or `(1999 film)` suffix."""
    stripped_title = regexp_replace(trim(title), r"\((?:[0-9]{4} )?film\)\z", "")
    return regexp_replace(lower(stripped_title), r"[^\p{L}\p{Nd}]+", "")


def match_by_title_and_year(
    wiki: DataFrame, catalog: DataFrame, max_year_gap: int = 1
) -> DataFrame:
    """Return all pairs of rows unmatched by IMDb id with equal normalized titles and years within `max_year_gap`.

    The year is part of the join key, so same-title remakes outside that range are never paired.
    """

    def find_unmatched(df: DataFrame, other_df: DataFrame, id_column: str) -> DataFrame:
        keyed = df.select(
            id_column,
            "imdb_id",
            title_key(col("title")).alias("title_key"),
            year("release_date").alias("year"),
        ).filter("title_key <> '' AND year IS NOT NULL")
        unmatched = join_lookup(
            keyed, other_df.select("imdb_id").distinct(), "imdb_id", "left_anti"
        )
        return checkpoint(unmatched.drop("imdb_id"))

    pages, entries = run_concurrently(
        wiki.sparkSession,
        lambda: find_unmatched(wiki, catalog, "record_no"),
        lambda: find_unmatched(catalog, wiki, "row_no"),
    )
    exploded_pages = pages.withColumn(
        "year_gap", explode(sequence(lit(-max_year_gap), lit(max_year_gap)))
    )
    pairs = join_many_to_many(
        exploded_pages.withColumn("year", expr("year - year_gap")),
        entries,
        ["title_key", "year"],
    )
    return pairs.select("record_no", "row_no", "title_key", "year_gap")


def _count_stage_rows_per_id(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the typed, matched and published rows per catalog id, aliased as `movie_id`."""
    wiki_dates = wiki.selectExpr(
        "imdb_id", "release_date AS release_date_wiki", "true AS is_matched"
    )
    entries = catalog.selectExpr("id AS movie_id", "imdb_id", "release_date").join(
        wiki_dates, "imdb_id", "left"
    )
    return entries.groupBy("movie_id").agg(
        expr("count(*) AS typed"),
        expr("count(is_matched) AS matched"),
        count_if(col("is_matched") & ~is_date_conflict(**FALSE_MATCH_RULE)).alias(
            "published"
        ),
    )


def find_unpublished_films(
    wiki: DataFrame, catalog: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return films that have votes but are missing from the film table, with the reason for each."""
    vote_counts = (
        votes.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(expr("count(*) AS votes"))
    )
    unpublished = vote_counts.join(
        _count_stage_rows_per_id(wiki, catalog), "movie_id", "left"
    ).filter("zeroifnull(published) = 0")
    return unpublished.selectExpr(
        "movie_id",
        "votes",
        """CASE WHEN typed IS NULL THEN 'not_in_catalog'
                WHEN matched = 0 THEN 'no_wiki_match'
                ELSE 'date_conflict' END AS reason""",
    )


def count_rows_by_stage(
    records: DataFrame, raw_catalog: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count the rows remaining after each stage of a refresh."""
    wiki = clean_wiki(records, ["release_date"])
    vote_counts = votes.groupBy("movie_id").agg(
        expr("count(*) AS votes"), count_if(is_counted_vote()).alias("counted")
    )
    counts_per_id = vote_counts.join(
        _count_stage_rows_per_id(wiki, clean_catalog(raw_catalog)), "movie_id", "full"
    )
    stages = [
        (
            parse_records(records),
            {"wiki_read": count("*"), "wiki_films": count_if(verdict() == "film")},
        ),
        (wiki, {"wiki_unique": count("*")}),
        (
            raw_catalog,
            {
                "catalog_read": count("*"),
                "catalog_not_adult": expr("count_if(adult = 'False')"),
            },
        ),
        (
            counts_per_id,
            {
                "catalog_typed": F.sum("typed"),
                "matched": F.sum("matched"),
                "published": F.sum("published"),
                "votes_read": F.sum("votes"),
                "votes_counted": F.sum("counted"),
                "votes_attached": expr("sum(counted) FILTER (WHERE published > 0)"),
            },
        ),
    ]
    return reduce(
        DataFrame.union,
        (totals_as_rows(df, aggregations, "stage") for df, aggregations in stages),
    )


def source_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which IMDb ids are in the scrape, the catalog or both."""
    return compute_title_id_coverage(
        wiki_first_per_film(spark, data_dir), catalog_clean(spark, data_dir)
    )


def false_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches dropped because a recent film's page has the IMDb id of an old film."""
    return find_false_matches(
        *load_cleaned_sources(spark, data_dir, ["title", "release_date"])
    )


def title_year_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate matches by title and year for rows that did not match on IMDb id."""
    return match_by_title_and_year(
        *load_cleaned_sources(spark, data_dir, ["title", "release_date"])
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films that have votes but are not published, with the reason for each."""
    wiki, catalog = load_cleaned_sources(spark, data_dir, ["release_date"])
    return find_unpublished_films(wiki, catalog, read_table(spark, data_dir, "ratings"))


def refresh_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per refresh stage so operators can see where rows are dropped."""
    return count_rows_by_stage(
        *(
            read_table(spark, data_dir, name)
            for name in ("wiki_records", "film_catalog", "ratings")
        )
    )
