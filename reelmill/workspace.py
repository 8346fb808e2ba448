"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelmill import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder that lasts for the lifetime of the application."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), purpose)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Slower to start than `checkpoint`, but much faster to scan for large tables."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, *keys: str, buckets: int | None = None) -> DataFrame:
    """Stage `df` bucketed by `keys`, so that joins and aggregations on those keys avoid shuffling it."""
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark, 'stage')}/rows"
    )
    staged_df = spark.table(table_name)
    # Bucketing requires a catalog table, but the entry is no longer needed once the DataFrame is resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def stage_in_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Hash `key` into a `block` column and stage `df` bucketed by it. Each block ID maps to a different bucket."""
    candidate_ids = df.sparkSession.range(32 * num_blocks).selectExpr(
        "int(id) AS block"
    )
    bucket_min_ids = (
        candidate_ids.groupBy(pmod(F.hash("block"), lit(num_blocks)))
        .agg(F.min("block"))
        .collect()
    )
    block_ids = sorted(block_id for _, block_id in bucket_min_ids)
    block_col = get(
        lit(block_ids), pmod(xxhash64(key), lit(len(block_ids))).cast("int")
    )
    return stage_by(df.withColumn("block", block_col), "block", buckets=num_blocks)


@contextmanager
def joining_in_buckets(spark: SparkSession) -> Iterator[None]:
    """Allow bucketed joins when the bucket columns are a subset of the join keys. Restore the setting on exit."""
    previous_value = spark.conf.get(_ALL_KEYS_SETTING)
    spark.conf.set(_ALL_KEYS_SETTING, "false")
    try:
        yield
    finally:
        if previous_value != "false":
            spark.conf.set(_ALL_KEYS_SETTING, previous_value)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], df: DataFrame, totals: dict[str, Column]
):
    observation = Observation()
    metrics = [
        agg_expr.alias(name)
        for name, agg_expr in {"rows": count("*"), **totals}.items()
    ]
    return save(df.observe(observation, *metrics)), observation.get


def checkpoint_with_totals(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df`, computing its row count (`rows`) and the given aggregates in the same pass."""
    return _save_with_metrics(checkpoint, df, totals)


def stage_with_totals(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df`, computing its row count (`rows`) and the given aggregates in the same pass."""
    return _save_with_metrics(stage, df, totals)


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame from driver-side rows, using Arrow so that reading it needs no Python workers."""
    columns = dict(zip(StructType.fromDDL(schema).names, zip(*rows)))
    return spark.createDataFrame(pa.table(columns) if rows else [], schema)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, waiting for all of them to finish before raising any failure."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(with_session(job)) for job in jobs]
    return [future.result() for future in futures]
