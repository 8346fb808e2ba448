"""Aggregations. Each partially aggregates before the shuffle, so a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import MapType, VariantType

from reelmill.functions.expressions import constant_array
from reelmill.operators.columns import quoted

MAX_NULL_FRACTION = 0.9


def _one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    selector: Callable,
    aggs: Mapping[str, Column],
) -> DataFrame:
    value_cols = [
        quoted(name) for name in df.columns if name not in keys and name not in aggs
    ]
    row = selector(expr(f"struct({', '.join(value_cols)})"), struct(*order_by))
    grouped = df.groupBy(*keys).agg(
        row.alias("_row"), *(agg.alias(name) for name, agg in aggs.items())
    )
    columns = [*df.columns, *(name for name in aggs if name not in df.columns)]
    return grouped.selectExpr(
        *(
            f"_row.{name}" if name in value_cols else name
            for name in map(quoted, columns)
        )
    )


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], **aggs: Column
) -> DataFrame:
    """Keep the first row per key, adding any `aggs` computed over all of its rows. Null keys form one group."""
    return _one_row_per_key(df, keys, order_by, min_by, aggs)


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], **aggs: Column
) -> DataFrame:
    """Like `dedupe_keep_first`, but keep the last row. Nulls sort first, so non-null values take precedence."""
    return _one_row_per_key(df, keys, order_by, max_by, aggs)


def totals_as_rows(
    df: DataFrame, aggs: Mapping[str, Column], label: str, value: str = "row_count"
) -> DataFrame:
    """Compute several table-level counts in one pass and return one row each. An empty table yields zeros."""
    names = constant_array(aggs)
    counts = df.agg(array(*aggs.values()).cast("array<bigint>").alias("counts"))
    return counts.select(
        explode(map_from_arrays(names, "counts")).alias(label, value)
    ).fillna(0)


def null_profile(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `nulls` for every column, computed in one pass."""
    counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals = df.selectExpr("count(*) AS row_count", f"array({counts}) AS counts")
    per_column = explode(map_from_arrays(constant_array(df.columns), "counts")).alias(
        "column_name", "filled"
    )
    return totals.select("row_count", per_column).selectExpr(
        "column_name", "row_count", "row_count - filled AS nulls"
    )


def is_dense(null_count, row_count, max_null_fraction: float = MAX_NULL_FRACTION):
    """Check that the null fraction is strictly below the threshold, in exact arithmetic. Accepts numbers or columns."""
    threshold = Fraction(str(max_null_fraction))
    return null_count * threshold.denominator < row_count * threshold.numerator


def column_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct non-null values to pivot on. Raise if they exceed `spark.sql.pivotMaxValues`."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0]
        for row in df.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values, too many for one column each"
        )
    return values


def count_by(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str = "count"
) -> DataFrame:
    """Count the non-null values of `value_col` per key. Rows with a null or NaN key are excluded."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(count(value_col).alias(name))


def pivot_counts(
    counts: DataFrame,
    index: str,
    column: str,
    values: Sequence | None = None,
    count_col: str = "count",
) -> DataFrame:
    """Sum `count_col` into one row per `index` and one column per value; missing combinations are null.

    Conditional sums need one shuffle where `pivot` needs two. If `values` is omitted, an extra job collects them.
    """
    if values is None:
        values = column_values(counts, column)
    pivot_col = col(column)
    weight = col(count_col)
    aggs = [
        F.sum(when(pivot_col == value, weight)).alias(str(value)) for value in values
    ]
    return counts.groupBy(index).agg(*aggs) if aggs else counts.select(index).distinct()


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Count rows per distinct value, including null. Variants and maps are compared as JSON strings."""
    value = col(column)
    if isinstance(df.schema[column].dataType, (VariantType, MapType)):
        value = coalesce(to_json(value), lit("null"))
    return df.groupBy(value.alias(column)).agg(count("*").alias(name))
