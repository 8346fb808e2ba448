"""Update the film table incrementally from daily changes instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmill.operators.aggregates import dedupe_keep_last
from reelmill.operators.columns import select_ordered
from reelmill.operators.joins import attach_histogram
from reelmill.plans.catalog.entries import clean_catalog, split_catalog
from reelmill.plans.incremental.catalog import (
    CATALOG,
    get_initial_versions,
    filter_listed_entries,
    merge_updates,
    split_updates,
    build_initial_entries,
)
from reelmill.plans.incremental.scrape import (
    PAGES,
    merge_scrape_files,
    split_daily_pages,
    build_initial_pages,
)
from reelmill.plans.incremental.votes import HISTOGRAM, merge_into_histogram
from reelmill.plans.movies.table import MOVIE_COLUMNS, dedupe_by_catalog_id, reconcile
from reelmill.plans.publishing.refresh import CATALOG_FAULTS, store_malformed
from reelmill.plans.ratings.histograms import COUNT_COLUMNS, vote_histogram
from reelmill.plans.wiki.films import clean_wiki, split_scrape
from reelmill.sinks.folder import Commit, FolderStore, Snapshot
from reelmill.sinks.keyed import KeyedTable
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint, run_concurrently

# Doubles within this relative tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-9

# Each update appends a row per affected film with the store's `version`; a null `imdb_id` marks a deletion.
FILMS = KeyedTable(
    "films", "kaggle_id", lambda df: dedupe_keep_last(df, ["kaggle_id"], ["version"])
)

# Index of every (IMDb id, catalog id) pair ever seen, used to map new pages to films without scanning the catalog.
LINKS = KeyedTable("catalog_links", "imdb_id", lambda df: df.distinct())


def _build_film_rows(
    pages: DataFrame, entries: DataFrame, histogram: DataFrame
) -> DataFrame:
    films = reconcile(pages, filter_listed_entries(entries), MOVIE_COLUMNS)
    return attach_histogram(films, histogram, "kaggle_id", "movie_id")


def _with_commit_version(commit: Commit, films: DataFrame) -> DataFrame:
    return select_ordered(films, [*MOVIE_COLUMNS, *COUNT_COLUMNS]).withColumn(
        "version", lit(commit.version)
    )


def _select_id_links(entries: DataFrame) -> DataFrame:
    return entries.select("imdb_id", "id").dropna()


def _init_pages(commit: Commit, records: DataFrame) -> None:
    films, malformed, _ = split_scrape(records)
    PAGES.start(commit, build_initial_pages(films))
    store_malformed(commit, malformed)


def _init_catalog(commit: Commit, raw_catalog: DataFrame) -> None:
    entries, invalid_values = split_catalog(raw_catalog)
    CATALOG.start(commit, get_initial_versions(entries))
    LINKS.start(commit, _select_id_links(CATALOG.changes(commit)))
    commit.replace(CATALOG_FAULTS, invalid_values)


def _run_initial_load(
    commit: Commit, records: DataFrame, raw_catalog: DataFrame, votes: DataFrame
) -> None:
    run_concurrently(
        commit.spark,
        lambda: _init_pages(commit, records),
        lambda: _init_catalog(commit, raw_catalog),
        lambda: HISTOGRAM.start(commit, vote_histogram(votes)),
    )
    films = _build_film_rows(
        PAGES.read(commit), CATALOG.read(commit), HISTOGRAM.read(commit)
    )
    FILMS.start(commit, _with_commit_version(commit, films))


def _find_affected_ids(commit: Commit) -> DataFrame:
    """Return the catalog ids with an update, new votes or a new page in this commit."""
    rescraped_links = LINKS.read(commit, only=PAGES.changes(commit))
    updated_ids = CATALOG.changes(commit).select("id")
    voted_ids = HISTOGRAM.changes(commit).select("movie_id")
    return rescraped_links.select("id").union(updated_ids).union(voted_ids).distinct()


def _merge_batch(
    commit: Commit, scrape_files: DataFrame, updates: DataFrame, votes: DataFrame
) -> None:
    run_concurrently(
        commit.spark,
        lambda: merge_scrape_files(commit, scrape_files),
        lambda: merge_updates(commit, updates),
        lambda: merge_into_histogram(commit, votes),
    )
    LINKS.merge(commit, _select_id_links(CATALOG.changes(commit)), combined=True)
    affected_ids = checkpoint(_find_affected_ids(commit))
    entries = checkpoint(CATALOG.read(commit, only=affected_ids))
    rebuilt_films = _build_film_rows(
        checkpoint(PAGES.read(commit, only=entries.select("imdb_id").distinct())),
        entries,
        HISTOGRAM.read(commit, only=affected_ids.toDF("movie_id")),
    )
    changes = entries.selectExpr("id AS kaggle_id").join(
        rebuilt_films, "kaggle_id", "left"
    )
    FILMS.merge(commit, _with_commit_version(commit, changes), combined=True)


def init_film_tables(
    store: FolderStore, records: DataFrame, raw_catalog: DataFrame, votes: DataFrame
) -> bool:
    """Build the film table and its upstream tables, unless the store is already initialized.

    Malformed records and invalid catalog values are also stored, as in a full refresh.
    """
    return store.apply_once("start", _run_initial_load, records, raw_catalog, votes)


def update_film_tables(
    store: FolderStore,
    batch_id: str,
    scrape_files: DataFrame,
    updates: DataFrame,
    votes: DataFrame,
) -> bool:
    """Merge one incremental batch and rewrite only the affected films.

    All tables are updated in a single commit. Returns False if the batch was already merged.
    """
    return store.apply_once(batch_id, _merge_batch, scrape_files, updates, votes)


def read_current_films(snapshot: Snapshot) -> DataFrame:
    """Read the current film table from a store initialized by `init_film_tables`."""
    return FILMS.read(snapshot).filter("imdb_id IS NOT NULL").drop("version")


def diff_film_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the added, removed and changed films. Both inputs must have one row per `kaggle_id`."""
    dtypes = dict(before.dtypes)
    compare_columns = sorted(set(MOVIE_COLUMNS) - {"kaggle_id"})

    def build_equality_sql(column: str) -> str:
        old, new = f"old.{column}", f"new.{column}"
        is_close = f"abs({old} - {new}) <= {RELATIVE_TOLERANCE} * greatest(abs({old}), abs({new}))"
        return (
            f"{old} <=> {new} OR {is_close}"
            if dtypes[column] == "double"
            else f"{old} <=> {new}"
        )

    changed_columns_sql = ", ".join(
        f"if({build_equality_sql(column)}, NULL, '{column}')"
        for column in compare_columns
    )
    old_films, new_films = (
        films.selectExpr(
            "kaggle_id", f"struct({', '.join(compare_columns)}) AS {alias}"
        )
        for films, alias in ((before, "old"), (after, "new"))
    )
    changes = old_films.join(new_films, "kaggle_id", "full").selectExpr(
        "kaggle_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "if(new IS NULL, old.title, new.title) AS title",
    )
    return changes.filter("NOT changed_columns <=> ''")


def preview_update(
    records: DataFrame,
    raw_catalog: DataFrame,
    scrape_files: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Dry-run an incremental update and return its `diff_film_tables` result without writing to a store."""
    wiki = clean_wiki(records)
    pages, entries = run_concurrently(
        wiki.sparkSession,
        lambda: checkpoint(
            PAGES.combine(
                build_initial_pages(wiki).union(split_daily_pages(scrape_files)[0])
            )
        ),
        lambda: checkpoint(
            CATALOG.combine(
                build_initial_entries(raw_catalog).union(split_updates(updates)[0])
            )
        ),
    )
    before = dedupe_by_catalog_id(reconcile(wiki, clean_catalog(raw_catalog)))
    return diff_film_tables(
        before, reconcile(pages, filter_listed_entries(entries), MOVIE_COLUMNS)
    )


def movies_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film table after an initial load and an incremental update from all three sources."""
    store = FolderStore.scratch(spark, "films")
    sources = (
        read_table(spark, data_dir, name)
        for name in ("wiki_records", "film_catalog", "ratings")
    )
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("wiki_files", "catalog_updates", "rating_feed")
    )
    init_film_tables(store, *sources)
    update_film_tables(store, "deliveries", *feeds)
    return read_current_films(store.snapshot())


def movies_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the films that the daily feeds add, remove or change, along with the changed columns."""
    table_names = ("wiki_records", "film_catalog", "wiki_files", "catalog_updates")
    return preview_update(*(read_table(spark, data_dir, name) for name in table_names))
