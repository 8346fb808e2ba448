"""Build the movie table by reconciling the scrape with the catalog and joining rating counts."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from reelmill.operators.aggregates import dedupe_keep_first
from reelmill.operators.columns import (
    drop_columns,
    drop_date_conflicts,
    fill_zero_from,
    rename_columns,
    select_ordered,
)
from reelmill.operators.joins import attach_histogram, join_sources, suffix_overlaps
from reelmill.operators.ordering import with_row_index
from reelmill.plans.catalog.entries import ENTRY_COLUMNS, catalog_clean
from reelmill.plans.ratings.histograms import vote_histogram
from reelmill.plans.wiki.fields import FILM_FIELDS
from reelmill.plans.wiki.films import clean_wiki
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently

MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
RECONCILED_COLUMNS = ("row_no", *MOVIE_COLUMNS)

# A page for a recent film that has the IMDb ID of an old catalog film links to the wrong film.
FALSE_MATCH_RULE = {
    "late_col": "release_date_wiki",
    "after": date(1996, 1, 1),
    "early_col": "release_date",
    "before": date(1965, 1, 1),
}

# Catalog columns in which 0 means unknown, mapped to their fallback columns in the scrape.
FALLBACKS = {
    "runtime": "running_time",
    "budget": "budget_wiki",
    "revenue": "box_office",
}

_PUBLISHED_NAMES = {"id": "kaggle_id", "url": "wikipedia_url"}
_SCRAPE_COLUMN_MAP = {
    "runtime": "running_time",
    "budget": "budget",
    "revenue": "box_office",
    "wikipedia_url": "url",
    **{
        name: name
        for name in MOVIE_COLUMNS
        if name in FILM_FIELDS and name not in ENTRY_COLUMNS
    },
}


def match_sources(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the catalog and the scrape on `imdb_id`, suffixing overlapping scrape columns with `_wiki`."""
    return join_sources(
        *suffix_overlaps(catalog, wiki, "imdb_id", ("", "_wiki")), "imdb_id"
    )


def get_valid_matches(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of `match_sources` whose release dates do not conflict."""
    return drop_date_conflicts(match_sources(wiki, catalog), **FALSE_MATCH_RULE)


def reconcile(
    wiki: DataFrame, catalog: DataFrame, columns: Sequence[str] = RECONCILED_COLUMNS
) -> DataFrame:
    """Merge the two sources into one row per valid match.

    The catalog is more complete and takes precedence; the scrape adds credits and fills in unknown values.
    """
    fallbacks = {
        name: fallback for name, fallback in FALLBACKS.items() if name in columns
    }
    renames = {old: new for old, new in _PUBLISHED_NAMES.items() if new in columns}
    return select_ordered(
        rename_columns(
            fill_zero_from(get_valid_matches(wiki, catalog), fallbacks), renames
        ),
        columns,
    )


def get_required_scrape_columns(columns: Iterable[str]) -> set[str]:
    """Return the cleaned scrape columns that `reconcile` needs to produce `columns`."""
    return {
        "release_date",
        *(_SCRAPE_COLUMN_MAP[name] for name in columns if name in _SCRAPE_COLUMN_MAP),
    }


def build_film_table(
    reconciled: DataFrame, votes: DataFrame, index_col: str | None = None
) -> DataFrame:
    """Build the published film table, optionally with a leading `index_col` that numbers rows in catalog order.

    Votes are aggregated to one row per film before the join.
    """
    if index_col:
        reconciled = with_row_index(reconciled, ["row_no"], index_col)
    return attach_histogram(
        drop_columns(reconciled, ["row_no"]),
        vote_histogram(votes),
        "kaggle_id",
        "movie_id",
    )


def dedupe_by_catalog_id(reconciled: DataFrame) -> DataFrame:
    """Keep the first row per non-null catalog ID, with that ID's row count in `copies`."""
    return dedupe_keep_first(
        reconciled.filter("kaggle_id IS NOT NULL"),
        ["kaggle_id"],
        ["row_no"],
        copies=count("*"),
    )


def load_cleaned_sources(
    spark: SparkSession, data_dir: str, scrape_columns: Collection[str], **extra: Column
) -> list[DataFrame]:
    """Load the cleaned scrape, limited to `scrape_columns` and `extra`, and the typed catalog from `data_dir`."""
    return run_concurrently(
        spark,
        lambda: clean_wiki(
            read_table(spark, data_dir, "wiki_records"), scrape_columns, **extra
        ),
        lambda: catalog_clean(spark, data_dir),
    )


def load_unique_films(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load `kaggle_id` and the given columns of `movies_unique`. Only those are read, parsed and shuffled."""
    projected = reconcile(
        *load_cleaned_sources(spark, data_dir, get_required_scrape_columns(columns)),
        ["row_no", "kaggle_id", *columns],
    )
    return dedupe_by_catalog_id(projected).drop("row_no", "copies")


def movies_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scrape and the catalog on IMDb ID, drop false matches and fill in unknown numeric values."""
    return reconcile(
        *load_cleaned_sources(
            spark, data_dir, get_required_scrape_columns(MOVIE_COLUMNS)
        )
    )


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published film table with each film's vote count per rating value."""
    return build_film_table(
        movies_reconciled(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def movies_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published film table with a gapless row index, which gives duplicate films a unique key."""
    return build_film_table(
        movies_reconciled(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
        "row_index",
    )


def movies_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reconciled films by catalog ID, for analyses that must not double-count a film."""
    return dedupe_by_catalog_id(movies_reconciled(spark, data_dir))
