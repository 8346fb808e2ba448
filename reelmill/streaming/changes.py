"""Streaming ingestion of daily scrape files and catalog updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.aggregates import dedupe_keep_first, dedupe_keep_last
from reelmill.plans.deliveries.scans import SCRAPE_QUARANTINE
from reelmill.plans.incremental.catalog import UPDATE_QUARANTINE, split_updates
from reelmill.plans.incremental.scrape import split_daily_pages
from reelmill.plans.wiki.films import wiki_first_per_film
from reelmill.sinks.folder import Commit, FolderStore, Snapshot
from reelmill.sinks.keyed import KeyedTable
from reelmill.sources.replay import day_number
from reelmill.streaming.runner import backfill, start_stream
from reelmill.workspace import checkpoint, run_concurrently

SEEN_UPDATES = "seen_updates"

_ARRIVAL_ORDER = ("delivered_on", "file_name", "element_no")


def _keep_first_seen(rows: DataFrame) -> DataFrame:
    return dedupe_keep_first(
        rows, ["imdb_id"], _ARRIVAL_ORDER, sightings=F.sum("sightings")
    )


def _keep_latest_changes(rows: DataFrame) -> DataFrame:
    return dedupe_keep_last(
        rows, ["id"], ["changed_at", "update_no"], updates=F.sum("updates")
    )


NEW_FILMS = KeyedTable("new_films", "imdb_id", _keep_first_seen)
CHANGED_ENTRIES = KeyedTable("changed_entries", "id", _keep_latest_changes)


def register_new_films(
    scrape_files: DataFrame,
    store: FolderStore,
    known: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert films from a stream of scrape files into `NEW_FILMS`, skipping any whose `imdb_id` is in `known`."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        pages, rejected_df = split_daily_pages(batch_df)
        films = pages.selectExpr(
            "imdb_id",
            *_ARRIVAL_ORDER,
            "title",
            "budget",
            "release_date",
            "1 AS sightings",
        )
        new_films = _keep_first_seen(films).join(known, "imdb_id", "left_anti")
        run_concurrently(
            commit.spark,
            lambda: NEW_FILMS.merge(commit, new_films, combined=True),
            lambda: commit.append(SCRAPE_QUARANTINE, rejected_df),
        )

    return start_stream(scrape_files, store, NEW_FILMS.name, write_batch, every)


def _filter_unseen_updates(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop updates that were already processed.

    Update numbers increase over time, so filtering on the batch's range skips most `SEEN_UPDATES` files.
    """
    if SEEN_UPDATES not in snapshot.tables:
        return batch_df.distinct()
    min_update_no, max_update_no = batch_df.agg(
        F.min("update_no"), F.max("update_no")
    ).first()
    seen_updates = snapshot.read(SEEN_UPDATES).filter(
        col("update_no").between(min_update_no, max_update_no)
    )
    return batch_df.distinct().join(seen_updates, "update_no", "left_anti")


def follow_catalog(
    updates: DataFrame, store: FolderStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest state and update count of each changed entry. Redelivered updates are counted once."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_updates = checkpoint(_filter_unseen_updates(commit, batch_df))
        valid_df, rejected_df = split_updates(new_updates)
        changes = valid_df.selectExpr(
            "id",
            "update_no",
            "changed_at",
            "listed",
            "title",
            "budget",
            "popularity",
            "1 AS updates",
        )
        run_concurrently(
            commit.spark,
            lambda: CHANGED_ENTRIES.merge(commit, changes),
            lambda: commit.append(UPDATE_QUARANTINE, rejected_df),
            lambda: commit.append(SEEN_UPDATES, new_updates.select("update_no")),
        )

    return start_stream(updates, store, CHANGED_ENTRIES.name, write_batch, every)


def stream_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that appear in the daily scrape files but not in the full scrape."""
    job = partial(
        register_new_films,
        known=checkpoint(wiki_first_per_film(spark, data_dir).select("imdb_id")),
    )
    return NEW_FILMS.read(
        backfill(spark, data_dir, "wiki_files", day_number("delivered_on"), job)
    )


def stream_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each catalog entry changed by the update log."""
    return CHANGED_ENTRIES.read(
        backfill(spark, data_dir, "catalog_updates", col("update_no"), follow_catalog)
    )
