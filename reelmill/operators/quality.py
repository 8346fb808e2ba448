"""Data quality checks and auditing of loaded and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
)

from reelmill.functions.expressions import constant_array
from reelmill.operators.ordering import with_exclusive_prefix_sums

# Maps a column name to its raw value and failure reason. The reason is null if the value is valid.
Checks = Mapping[str, tuple[Column, Column]]


def filter_valid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that pass all checks."""
    return df.filter(coalesce(*(reason for _, reason in checks.values())).isNull())


def get_failed_checks(df: DataFrame, checks: Checks, keys: Sequence[str]) -> DataFrame:
    """Return one row per failed check, with `keys`, `column_name`, `raw_value` and `reason`."""
    raw_values, reasons = zip(*checks.values())
    results = arrays_zip(constant_array(checks), array(*raw_values), array(*reasons))
    return df.select(
        *keys, inline(results).alias("column_name", "raw_value", "reason")
    ).filter("reason IS NOT NULL")


def split_rejects(
    df: DataFrame, checks: Checks, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into its valid rows and its failed checks."""
    return filter_valid_rows(df, checks), get_failed_checks(df, checks, keys)


def build_load_audit(
    df: DataFrame, batch_col: str, is_loaded: Column, is_rejected: Column
) -> DataFrame:
    """Return one audit row per batch, with its sequence number, loaded and rejected counts, and loaded row range."""
    counts = df.groupBy(batch_col).agg(
        count_if(is_loaded).alias("rows_loaded"),
        count_if(is_rejected).alias("rows_rejected"),
    )
    return with_exclusive_prefix_sums(
        counts, [batch_col], batches=lit(1), row_from=col("rows_loaded")
    ).selectExpr(
        batch_col,
        "batches + 1 AS batch_no",
        "rows_loaded",
        "rows_rejected",
        "row_from",
        "row_from + rows_loaded AS row_to",
    )
