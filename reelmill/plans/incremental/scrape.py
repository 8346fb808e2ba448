"""Update the cleaned scrape incrementally from daily re-scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmill.operators.aggregates import dedupe_keep_first
from reelmill.plans.deliveries.scans import SCRAPE_QUARANTINE
from reelmill.plans.wiki.fields import FILM_COLUMNS
from reelmill.plans.wiki.films import film_records, type_films, wiki_films_clean
from reelmill.sinks.folder import Commit, FolderStore
from reelmill.sinks.keyed import KeyedTable
from reelmill.sources.replay import day_number, replay_batches
from reelmill.sources.scrape import split_scrape_files
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently


def build_initial_pages(wiki: DataFrame) -> DataFrame:
    """Convert cleaned films with an IMDb id to page rows, with a null delivery date so any re-scrape supersedes them."""
    return wiki.filter("imdb_id IS NOT NULL").selectExpr(
        *FILM_COLUMNS,
        "date(NULL) AS delivered_on",
        "string(NULL) AS file_name",
        "int(NULL) AS element_no"
    )


def split_daily_pages(scrape_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse daily scrape files into typed film pages with an IMDb id and rejects to quarantine."""
    records, rejects = split_scrape_files(scrape_files)
    pages = type_films(film_records(records)).filter("imdb_id IS NOT NULL")
    return (
        pages.selectExpr(*FILM_COLUMNS, "delivered_on", "file_name", "element_no"),
        rejects,
    )


def newest_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by IMDb id, keeping the first page from the latest delivery date."""
    latest_date_first = [expr("delivered_on IS NULL"), expr("-unix_date(delivered_on)")]
    return dedupe_keep_first(
        pages, ["imdb_id"], [*latest_date_first, "file_name", "element_no"]
    )


PAGES = KeyedTable("pages", "imdb_id", newest_pages)


def merge_scrape_files(commit: Commit, scrape_files: DataFrame) -> None:
    """Merge daily files into the stored scrape and quarantine unparseable input."""
    pages, rejects = split_daily_pages(scrape_files)
    run_concurrently(
        commit.spark,
        lambda: PAGES.merge(commit, pages),
        lambda: commit.append(SCRAPE_QUARANTINE, rejects),
    )


def wiki_rescrape_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned scrape after upserting the re-scraped pages."""
    store = FolderStore.scratch(spark, "pages")
    store.apply_once(
        "start", PAGES.start, build_initial_pages(wiki_films_clean(spark, data_dir))
    )
    for batch_id, scrape_files in replay_batches(
        read_table(spark, data_dir, "wiki_files"), day_number("delivered_on")
    ):
        store.apply_once(batch_id, merge_scrape_files, scrape_files)
    return PAGES.read(store.snapshot()).drop("file_name", "element_no")
