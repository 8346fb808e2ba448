"""Run the jobs non-interactively. The exit status is 0 on success and 1 if the input was rejected."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from reelmill.errors import InputValidationError
from reelmill.plans.deliveries.formats import check_formats
from reelmill.plans.incremental.movies import (
    read_current_films,
    init_film_tables,
    update_film_tables,
)
from reelmill.plans.incremental.scrape import PAGES
from reelmill.plans.publishing.export import export_by_year
from reelmill.plans.publishing.rating_loads import append_daily_files
from reelmill.plans.publishing.refresh import (
    MOVIES,
    RATINGS,
    Delivery,
    RefreshFailed,
    refresh,
)
from reelmill.queries import find_queries
from reelmill.session import build_session
from reelmill.sinks.folder import FolderStore
from reelmill.sinks.jdbc import JdbcStore
from reelmill.sinks.loads import Store, sink_bulk_load
from reelmill.sources.ratings import with_vote_names
from reelmill.sources.scrape import SCRAPE_LAYOUTS
from reelmill.sources.tables import read_as_table
from reelmill.sources.text_files import read_numbered_lines, read_whole_files
from reelmill.streaming.audience import track_milestones, track_sessions
from reelmill.streaming.changes import follow_catalog, register_new_films
from reelmill.streaming.landing import land_distinct_votes, microbatch_load
from reelmill.streaming.runner import stream_table, stream_whole_files
from reelmill.streaming.tallies import (
    count_daily_votes,
    keep_histogram,
    rank_trending_films,
    tally_low_budget_films,
)
from reelmill.workspace import checkpoint

log = logging.getLogger(__name__)

# Job name -> (streaming function, table that defines the schema of its input Parquet files).
STREAMING_JOBS = {
    "histogram": (keep_histogram, "rating_feed"),
    "daily-votes": (count_daily_votes, "rating_feed"),
    "distinct-votes": (land_distinct_votes, "rating_feed"),
    "trending": (rank_trending_films, "rating_feed"),
    "milestones": (track_milestones, "rating_feed"),
    "sessions": (track_sessions, "rating_feed"),
    "catalog": (follow_catalog, "catalog_updates"),
}


def _build_target_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if not args.target.startswith("jdbc:"):
        return FolderStore(spark, args.target)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcStore(
        spark,
        args.target,
        properties,
        cascade=args.cascade,
        connections=args.connections,
    )


def _build_input_paths(args: argparse.Namespace) -> Delivery:
    return Delivery(args.scrape, args.catalog, args.ratings, args.scrape_layout)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of the movies and ratings tables from the scrape, catalog and ratings inputs."""
    refresh(
        _build_input_paths(args),
        _build_target_store(spark, args),
        args.strict,
        args.indexed,
    )


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a ratings CSV to the ratings table as is, and show the latest batches."""
    report = sink_bulk_load(args.ratings, _build_target_store(spark, args), RATINGS)
    report.batches().orderBy("batch_no", ascending=False).show()


def _resume_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder of ratings files in micro-batches, resuming where the last run stopped."""
    microbatch_load(args.inbox, FolderStore(spark, args.target))


def _append_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append daily ratings files that have not been loaded yet, quarantining invalid lines."""
    append_daily_files(
        FolderStore(spark, args.target), read_numbered_lines(spark, args.ratings)
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the format of daily files and show any that are rejected."""
    scrape = read_whole_files(spark, args.scrape)
    catalog = read_whole_files(spark, args.catalog)
    rejected = check_formats(
        scrape, catalog, read_numbered_lines(spark, args.ratings)
    ).filter("NOT accepted")
    if count := rejected.count():
        rejected.show(truncate=False)
        raise InputValidationError(f"{count} file(s) do not have the agreed format")


def _init_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the tables maintained by `update` from the full scrape, catalog and ratings inputs."""
    records, catalog, votes = _build_input_paths(args).open(spark)
    init_film_tables(
        FolderStore(spark, args.target), records, catalog, with_vote_names(votes)
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of scrape files (JSON), catalog updates and votes (both Parquet) into the film table."""
    update_film_tables(
        FolderStore(spark, args.target),
        args.batch_id,
        read_whole_files(spark, args.scrape),
        read_as_table(spark, args.updates, "catalog_updates"),
        read_as_table(spark, args.votes, "rating_feed"),
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published tables, partitioned by year."""
    snapshot = FolderStore(spark, args.source).snapshot()
    export_by_year(
        args.target, snapshot.read(MOVIES), with_vote_names(snapshot.read(RATINGS))
    )


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that a store's current tables no longer reference, for use by a retention job."""
    for folder in FolderStore(spark, args.source).unused_folders():
        print(folder)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job, table = STREAMING_JOBS[args.job]
    job(
        stream_table(spark, args.inbox, table),
        FolderStore(spark, args.target),
        every=args.every,
    ).awaitTermination()


def _watch_new_films(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register films from incoming JSON scrape files that are not in the tables built by `start`."""
    existing_ids = FolderStore(spark, args.source).read(PAGES.name).select("imdb_id")
    scrape_files = stream_whole_files(spark, args.inbox)
    register_new_films(
        scrape_files, FolderStore(spark, args.target), existing_ids, args.every
    ).awaitTermination()


def _watch_low_budgets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate incoming votes for the low-budget films in the tables built by `start`."""
    films = checkpoint(
        read_current_films(FolderStore(spark, args.source).snapshot()).select(
            "kaggle_id", "title", "budget"
        )
    )
    feed = stream_table(spark, args.inbox, "rating_feed")
    tally_low_budget_films(
        feed, FolderStore(spark, args.target), films, args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of archived tables, and show or write its result."""
    result = find_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    refresh_cmd = add_command(
        "refresh", _refresh, "scrape", "catalog", "ratings", "target"
    )
    refresh_cmd.add_argument(
        "--strict",
        action="store_true",
        help="stop on a catalog value that cannot be typed",
    )
    refresh_cmd.add_argument(
        "--indexed", action="store_true", help="add a row number to both tables"
    )
    load_cmd = add_command("load-ratings", _load_ratings, "ratings", "target")
    add_command("resume-ratings", _resume_ratings, "inbox", "target")
    add_command("append-ratings", _append_ratings, "ratings", "target")
    add_command("check", _check, "scrape", "catalog", "ratings")
    start_cmd = add_command(
        "start", _init_tables, "scrape", "catalog", "ratings", "target"
    )
    add_command("update", _update, "batch-id", "scrape", "updates", "votes", "target")
    add_command("export", _export, "source", "target")
    add_command("unused", _list_unused_folders, "source")
    stream_cmd = add_command("stream", _run_stream, "inbox", "target")
    stream_cmd.add_argument("job", choices=STREAMING_JOBS)
    new_films_cmd = add_command(
        "watch-new-films", _watch_new_films, "inbox", "source", "target"
    )
    low_budgets_cmd = add_command(
        "watch-low-budgets", _watch_low_budgets, "inbox", "source", "target"
    )
    query_cmd = add_command("query", _run_query, "data")
    query_cmd.add_argument(
        "name", choices=find_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument("--output", help="a new folder for the result, as Parquet")
    for subparser in (stream_cmd, new_films_cmd, low_budgets_cmd):
        subparser.add_argument(
            "--every",
            help="keep running, with a batch every such interval, for example '5 minutes'",
        )
    for subparser in (refresh_cmd, start_cmd):
        subparser.add_argument(
            "--scrape-layout", default="lines", choices=SCRAPE_LAYOUTS
        )
    for subparser in (refresh_cmd, load_cmd):
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file with the user and password for a jdbc: target",
        )
        subparser.add_argument(
            "--cascade",
            action="store_true",
            help="also empty tables that refer to a replaced one",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="how many tasks insert into a jdbc: target at once",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmill").setLevel(args.log_level)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (InputValidationError, RefreshFailed) as error:
        log.error("%s", error)
        return 1
    return 0
