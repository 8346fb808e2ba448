"""Row numbering, ranking and running totals that never send a whole table or skewed group to one task.

A standard window function sorts each group in a single task. Here the rows are range-partitioned by
the sort order into slices of roughly equal size. Windows run within each slice, and one summary row
per slice supplies the contribution of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from reelmill.functions.expressions import constant_array
from reelmill.operators.joins import join_lookup
from reelmill.workspace import stage

SLICE, POSITION = "_slice", "_position"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

_COMBINE = {
    F.sum: lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class Running:
    """A running `F.sum`, `F.min` or `F.max` of a value over the preceding rows, or the following rows if `ahead`."""

    aggregate: Callable[[Column], Column]
    value: Column
    ahead: bool = False


def sort_into_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's `SLICE` and its `POSITION` within that slice.

    Ties are broken by input partition id, so even many rows with the same sort key are spread across
    slices. The result is materialized because range boundaries are resampled on every evaluation.
    """
    partitioned = df.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        *order_by, SLICE
    )
    slice_cols = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    return stage(partitioned.sortWithinPartitions(*order_by).withColumns(slice_cols))


def _slice_offsets(sliced: DataFrame, aggs: Sequence[Column]) -> list[Column]:
    """Return each aggregate's sum over all preceding slices. Collects one row per slice to the driver."""
    slice_totals = {
        row[0]: row[1:] for row in sliced.groupBy(SLICE).agg(*aggs).collect()
    }
    offsets = [[0] for _ in aggs]
    for slice_id in range(max(slice_totals, default=0)):
        for prefix_sums, total in zip(
            offsets, slice_totals.get(slice_id, [0] * len(aggs))
        ):
            prefix_sums.append(prefix_sums[-1] + (total or 0))
    return [
        constant_array(prefix_sums, "bigint")[col(SLICE)] for prefix_sums in offsets
    ]


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index as the first column."""
    sliced = sort_into_slices(df, order_by)
    (offset,) = _slice_offsets(sliced, [count("*")])
    return sliced.select((offset + col(POSITION)).alias(name), "*").drop(
        SLICE, POSITION
    )


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **weights: Column
) -> DataFrame:
    """Add a column for each integer weight, holding its sum over all preceding rows of the table."""
    sliced = sort_into_slices(df, order_by)
    offsets = _slice_offsets(sliced, [F.sum(weight) for weight in weights.values()])
    window = (
        Window.partitionBy(SLICE)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: offset + zeroifnull(F.sum(weight).over(window))
        for (name, weight), offset in zip(weights.items(), offsets)
    }
    return sliced.withColumns(prefix_sums).drop(SLICE, POSITION)


def with_running_aggregates(
    sliced: DataFrame, keys: Sequence[str], **aggs: Running
) -> DataFrame:
    """Add running aggregates within each group. Grouping keys must not be null.

    Sorting by `SLICE` and `POSITION` must give the order within each group, as it does after calling
    `sort_into_slices` with the grouping keys followed by that order. Rows may have been filtered out
    since. A sum over no rows is 0; a minimum or maximum is null.
    """

    def accumulate(
        value: Column, agg: Running, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            desc(order_by) if agg.ahead else order_by
        )
        return agg.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_keys = [*keys, SLICE]
    slice_aggs = {f"_outside_{name}": agg for name, agg in aggs.items()}
    summaries = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in slice_aggs.items())
    )
    offsets = summaries.withColumns(
        {
            name: accumulate(col(name), agg, keys, SLICE)
            for name, agg in slice_aggs.items()
        }
    )
    combined = {
        name: _COMBINE[agg.aggregate](
            accumulate(agg.value, agg, slice_keys, POSITION), col(f"_outside_{name}")
        )
        for name, agg in aggs.items()
    }
    return sliced.join(offsets, slice_keys).withColumns(combined).drop(*slice_aggs)


def with_rank(
    df: DataFrame, value_col: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows by `value_col` descending, as SQL `RANK` does. Values and keys must not be null."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    if keys:
        sliced = sort_into_slices(counts, [*keys, desc(value_col)])
        counts = with_running_aggregates(
            sliced, keys, above=Running(F.sum, col("_rows"))
        )
    else:
        counts = with_exclusive_prefix_sums(
            counts, [desc(value_col)], above=col("_rows")
        )
    return join_lookup(
        df,
        counts.select(*keys, value_col, (col("above") + 1).alias(name)),
        [*keys, value_col],
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a skewed group sends
    only `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= limit)
