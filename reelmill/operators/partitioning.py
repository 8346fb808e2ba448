"""Partitioning helpers that parallelize expensive transformations on small inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_BYTES_PER_TASK = 192 * 1024

# Approximate minimum input size of a scan task.
ROW_GROUP_BYTES = 32 * 1024 * 1024
TEXT_SPLIT_BYTES = 4 * 1024 * 1024

# This many narrow rows can be grouped and sorted in a few hundred megabytes of memory.
TASK_ROWS = 1_000_000


def repartition_small_scan(
    df: DataFrame, keys: Sequence[str], size: int, split_bytes: int
) -> DataFrame:
    """Hash-partition a scan of `size` bytes by a unique key if it has too few splits to use all cores.

    Parsing a single split can take minutes. A large input already has enough splits and is returned
    unchanged, so only small inputs incur this shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size // _BYTES_PER_TASK, cores)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size < cores * split_bytes
        else df
    )


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that multiplies rows, with an explicit partition count that AQE will not coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(df: DataFrame, rows: float) -> int:
    """Return a partition count that uses all cores and keeps each partition to about `TASK_ROWS` rows at most."""
    return max(
        math.ceil(rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
