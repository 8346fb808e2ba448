"""Sources, a shared exactly-once writer and backfill helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmill.schemas import TABLE_SCHEMAS, VOTES_CSV_SCHEMA
from reelmill.sinks.folder import Commit, FolderStore, Snapshot
from reelmill.sources.ratings import CSV_DIALECT
from reelmill.sources.replay import day_number, period_number, replay_files
from reelmill.sources.tables import read_table
from reelmill.sources.text_files import as_delivered_files

FILES_PER_BATCH = 1000


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of `table`."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(input_dir)
    )


def stream_ratings_csv(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ratings CSV files with a header row. A header mismatch or malformed record fails the stream."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(VOTES_CSV_SCHEMA)
        .options(**CSV_DIALECT)
        .csv(input_dir)
    )


def stream_whole_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files as one row per file."""
    return as_delivered_files(
        _build_stream_reader(spark, files_per_batch).text(input_dir, wholetext=True)
    )


def start_stream(
    stream_df: DataFrame,
    store: FolderStore,
    name: str,
    write_batch: Callable[[Commit, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch exactly once.

    By default the query processes the available data and stops; set `every` to a trigger interval
    (e.g. "5 minutes") to keep it running. Spark may replay the last batch after a restart, so the
    store uses the batch ID to make the commit idempotent across all of its tables. The checkpoint
    is kept inside the store so that both share the same lifecycle.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply_once(f"{name}-{batch_id}", write_batch, batch_df):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_col: Column,
    job: Callable[..., StreamingQuery],
) -> Snapshot:
    """Replay an archived table through a streaming job in two halves; the second run resumes from the checkpoint."""
    archive = read_table(spark, data_dir, table)
    store = FolderStore.scratch(spark, "stream")
    for input_dir in replay_files(archive, period_number(archive, order_col, 2)):
        job(stream_table(spark, input_dir, table), store).awaitTermination()
    return store.snapshot()


def backfill_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> Snapshot:
    """Run `backfill` on the vote feed, split by arrival date."""
    return backfill(spark, data_dir, "rating_feed", day_number("received_at"), job)
