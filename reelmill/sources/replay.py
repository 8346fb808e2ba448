"""Replay archived tables as source input, to backfill jobs that read files or daily batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, unix_date, when

from reelmill import files
from reelmill.sources.catalog import CSV_DIALECT
from reelmill.sources.ratings import with_csv_names
from reelmill.workspace import create_scratch_folder

# Gzip files are not splittable, so limit them to about 20 MB each.
_VOTES_PER_GZIP_FILE = 2_000_000


def _get_writer(df: DataFrame, compressed: bool) -> DataFrameWriter:
    return (
        df.write.option("compression", "gzip").option("zlib.compress.level", "FOUR")
        if compressed
        else df.write
    )


def write_scrape_lines(
    records_df: DataFrame, path: str, compressed: bool = False
) -> None:
    """Write one record per line, in `record_no` order.

    Line breaks are replaced with tabs. JSON allows both between tokens and forbids both inside strings,
    so each record's validity is unchanged.
    """
    line = replace(replace("record_json", lit("\n"), lit("\t")), lit("\r"), lit("\t"))
    _get_writer(records_df.orderBy("record_no").select(line), compressed).text(path)


def write_catalog_csv(
    catalog_df: DataFrame, path: str, compressed: bool = False
) -> None:
    """Write CSV with a header, in `row_no` order.

    The output round-trips through `scan_catalog_csv`, except that empty strings become null.
    """
    writer = _get_writer(catalog_df.orderBy("row_no").drop("row_no"), compressed)
    writer.options(**CSV_DIALECT).csv(path, header=True, quoteAll=True)


def write_ratings_csv(votes_df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV with a header, encoding nulls as empty fields."""
    size_options = {"maxRecordsPerFile": _VOTES_PER_GZIP_FILE} if compressed else {}
    _get_writer(with_csv_names(votes_df), compressed).options(**size_options).csv(
        path, header=True
    )


def _period_conditions(
    df: DataFrame, order_col: Column, num_periods: int
) -> list[Column]:
    """Build predicates that split an integer column, such as a day number, into consecutive, roughly equal ranges."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    upper_bounds = [
        min_value + (max_value - min_value) * index // num_periods
        for index in range(1, num_periods + 1)
    ]
    return [
        order_col <= upper_bounds[0],
        *(
            (order_col > start) & (order_col <= end)
            for start, end in pairwise(upper_bounds)
        ),
    ]


def period_number(df: DataFrame, order_col: Column, num_periods: int) -> Column:
    """Return each row's zero-based period index, splitting `order_col` into `num_periods` consecutive ranges."""
    return coalesce(
        *(
            when(condition, index)
            for index, condition in enumerate(
                _period_conditions(df, order_col, num_periods)
            )
        )
    )


def day_number(column: str) -> Column:
    return unix_date(col(column).cast("date"))


def replay_batches(
    df: DataFrame, order_col: Column, num_periods: int = 2
) -> list[tuple[str, DataFrame]]:
    """Split a log into consecutive batches, each with an id. Rows with equal `order_col` values share a batch.

    The last batch is repeated to simulate the at-least-once delivery of the live sources.
    """
    batches = [
        (f"period-{index}", df.filter(condition))
        for index, condition in enumerate(
            _period_conditions(df, order_col, num_periods)
        )
    ]
    return [*batches, batches[-1]]


def replay_files(
    df: DataFrame, batch_col: Column, file_format: str = "parquet", **options
) -> Iterator[str]:
    """Replay rows into a new landing directory, one `batch_col` value at a time, yielding its path after each.

    The files are staged once, then each batch is moved in as a unit. An empty table produces a single
    empty file.
    """
    spark = df.sparkSession
    landing_dir = create_scratch_folder(spark, "inbox")
    staging_dir = f"{create_scratch_folder(spark, 'replay')}/waiting"
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").save(
        staging_dir, file_format, **options
    )
    batch_ids = sorted(
        int(name.partition("=")[2])
        for name in files.names(spark, f"{staging_dir}/delivery=*")
    )
    if not batch_ids:
        df.write.save(f"{landing_dir}/empty", file_format, **options)
        yield landing_dir
    for batch_id in batch_ids:
        files.rename(
            spark, f"{staging_dir}/delivery={batch_id}", f"{landing_dir}/{batch_id}"
        )
        yield landing_dir
