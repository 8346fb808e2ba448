"""Export the prepared datasets for analysts, partitioned by year."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year, zeroifnull

from reelmill import files
from reelmill.plans.movies.table import movies_with_ratings
from reelmill.plans.publishing.refresh import MOVIES, RATINGS
from reelmill.plans.ratings.votes import with_time
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently, create_scratch_folder


def _write_by_year(df: DataFrame, date_col: str, path: str) -> None:
    """Write `df` as Parquet, partitioned by the year of `date_col`.

    Rebalancing produces a few large files per year while still splitting a skewed year across many tasks.
    """
    with_year = df.withColumn("folder_year", zeroifnull(year(date_col)))
    with_year.hint("rebalance", "folder_year").write.parquet(
        path, partitionBy="folder_year"
    )


def export_by_year(root: str, movies: DataFrame, votes: DataFrame) -> None:
    """Export films to `root/movies` by release year and votes to `root/ratings` by rating year.

    Both are plain partitioned Parquet, and rows with a null date go to year 0. Both are fully staged
    before either is moved into place. Any previous export is moved to `root/_replaced`, which Parquet
    readers ignore.
    """
    spark = movies.sparkSession
    export_id = uuid.uuid4().hex
    staging_prefix = f"{root}/_incoming/{export_id}"
    backup_prefix = f"{root}/_replaced/{export_id}"
    run_concurrently(
        spark,
        lambda: _write_by_year(movies, "release_date", f"{staging_prefix}-{MOVIES}"),
        lambda: _write_by_year(
            with_time(votes), "rated_at", f"{staging_prefix}-{RATINGS}"
        ),
    )
    for name in (MOVIES, RATINGS):
        if files.exists(spark, f"{root}/{name}"):
            files.rename(spark, f"{root}/{name}", f"{backup_prefix}-{name}")
        files.rename(spark, f"{staging_prefix}-{name}", f"{root}/{name}")


def build_export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows in the exported files per dataset and year."""
    movies, ratings = (
        spark.read.schema("folder_year int")
        .parquet(f"{root}/{name}")
        .selectExpr(f"'{name}' AS dataset", "folder_year")
        for name in (MOVIES, RATINGS)
    )
    return (
        movies.union(ratings)
        .groupBy("dataset", "folder_year")
        .agg(count("*").alias("row_count"))
    )


def dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export films and votes by year and return the row count of each partition."""
    root = create_scratch_folder(spark, "export")
    export_by_year(
        root,
        movies_with_ratings(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
    )
    return build_export_manifest(spark, root)
