"""Bulk and daily incremental loads into the published ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from reelmill.operators.joins import join_lookup, measure
from reelmill.plans.deliveries.scans import RATINGS_QUARANTINE
from reelmill.plans.publishing.refresh import RATINGS
from reelmill.sinks.folder import FolderStore, Snapshot
from reelmill.sinks.loads import LoadReport, sink_bulk_load, sink_truncate_reload
from reelmill.sources.ratings import (
    is_accepted_header,
    split_rating_lines,
    with_csv_names,
    with_vote_names,
)
from reelmill.sources.replay import write_ratings_csv
from reelmill.sources.tables import read_table
from reelmill.workspace import create_report_df, run_concurrently, create_scratch_folder

SEEN_FILES = "ratings_files"


def _find_pending_files(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return the files not yet loaded. A rejected file is retried once its header is valid."""
    candidates = lines.groupBy("file_name").agg(
        bool_or(is_accepted_header()).alias("accepted")
    )
    if SEEN_FILES not in snapshot.tables:
        return candidates
    seen_files = snapshot.read(SEEN_FILES).toDF("seen_name", "was_accepted")
    return candidates.join(
        seen_files,
        expr("file_name = seen_name AND (was_accepted OR NOT accepted)"),
        "left_anti",
    )


def append_daily_files(store: FolderStore, lines: DataFrame) -> int:
    """Append the votes from all new files and return the number of rows appended.

    The votes, quarantined lines and list of seen files are committed atomically, so no file is
    loaded twice, regardless of where a previous run stopped.
    """
    new_files = measure(_find_pending_files(store.snapshot(), lines))
    if not new_files.rows:
        return 0
    votes, rejects = split_rating_lines(
        join_lookup(lines, new_files, "file_name", "left_semi")
    )
    with store.commit() as commit:
        appended_count, *_ = run_concurrently(
            store.spark,
            lambda: commit.append(RATINGS, with_csv_names(votes)),
            lambda: commit.append(RATINGS_QUARANTINE, rejects),
            lambda: commit.append(SEEN_FILES, new_files.table),
        )
    return appended_count


def count_rows_per_film(snapshot: Snapshot) -> DataFrame:
    """Count each film's stored votes, and how many of them were appended since the last full load."""
    stored = snapshot.read(RATINGS).selectExpr(
        "movieId AS movie_id", "1 AS stored", "0 AS appended"
    )
    combined = stored.union(
        snapshot.read_appended(RATINGS).selectExpr("movieId", "0", "1")
    )
    return combined.groupBy("movie_id").agg(
        F.sum("stored").alias("stored_rows"), F.sum("appended").alias("appended_rows")
    )


def _load_archived_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[FolderStore, LoadReport]:
    path = f"{create_scratch_folder(spark, 'delivery')}/ratings"
    store = FolderStore.scratch(spark, "published")
    write_ratings_csv(read_table(spark, data_dir, "ratings"), path)
    return store, sink_bulk_load(path, store, RATINGS)


def ratings_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the ratings from CSV into a new table and read it back."""
    store, _ = _load_archived_ratings(spark, data_dir)
    return with_vote_names(store.read(RATINGS))


def ratings_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the ratings from CSV and return the progress reports emitted after every million rows."""
    _, load_report = _load_archived_ratings(spark, data_dir)
    schema = "report_no bigint, row_from bigint, row_to bigint, elapsed_seconds double"
    return create_report_df(spark, load_report.progress, schema)


def ratings_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings, run the daily append twice over the same files, and count each film's rows."""
    store = FolderStore.scratch(spark, "published")
    lines = read_table(spark, data_dir, "rating_lines")
    sink_truncate_reload(
        with_csv_names(read_table(spark, data_dir, "ratings")), store, RATINGS
    )
    append_daily_files(store, lines)
    append_daily_files(store, lines)
    return count_rows_per_film(store.snapshot())
