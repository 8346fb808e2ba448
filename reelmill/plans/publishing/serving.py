"""Load the published tables into the relational serving database."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.columns import encode_nested_columns
from reelmill.plans.movies.table import movies_with_ratings
from reelmill.plans.publishing.refresh import MOVIES, RATINGS
from reelmill.sinks.embedded import embedded_database_url
from reelmill.sinks.jdbc import JdbcStore
from reelmill.sinks.loads import sink_append, sink_truncate_reload
from reelmill.sources.ratings import with_csv_names
from reelmill.workspace import checkpoint, create_report_df, run_concurrently

DATABASE_SETTING = "spark.reelmill.database.url"


def get_serving_database(spark: SparkSession, cascade: bool = False) -> JdbcStore:
    """Return a store for the JDBC URL configured in `DATABASE_SETTING`.

    If unset, fall back to a new embedded database, which is rejected if executors would be unable to reach it.
    """
    return JdbcStore(
        spark,
        spark.conf.get(DATABASE_SETTING, None) or embedded_database_url(spark),
        cascade=cascade,
    )


def reload_with_dependents(
    database: JdbcStore, movies: DataFrame, votes: DataFrame
) -> DataFrame:
    """Truncate and reload the existing `movies` and `ratings` tables.

    Returns the row and key constraint counts of each affected table, before and after the reload.
    """
    tables = database.with_dependents([MOVIES, RATINGS])

    def get_table_stats() -> list[tuple[int, int]]:
        return [
            (database.count(table.sql), len(database.key_constraints(table)))
            for table in tables
        ]

    stats_before = get_table_stats()
    with database.commit() as commit:
        run_concurrently(
            database.spark,
            lambda: commit.replace(MOVIES, movies),
            lambda: commit.replace(RATINGS, with_csv_names(votes)),
        )
    return create_report_df(
        database.spark,
        [
            (table.name.lower(), *old, *new)
            for table, old, new in zip(tables, stats_before, get_table_stats())
        ],
        "table_name string, rows_before bigint, constraints_before int, rows_after bigint, constraints_after int",
    )


def movies_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film table with nested columns encoded as JSON, then truncate it, reload it and read it back."""
    database, movies = run_concurrently(
        spark,
        lambda: get_serving_database(spark),
        lambda: checkpoint(encode_nested_columns(movies_with_ratings(spark, data_dir))),
    )
    sink_append(movies, database, MOVIES)
    sink_truncate_reload(movies, database, MOVIES)
    return database.read(MOVIES)
