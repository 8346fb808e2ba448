"""Shared test helpers."""

import math
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame

from reelmill.schemas import TABLE_SCHEMAS
from reelmill.sql import build_statement


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, value)


def to_sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to a sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
            if not _values_match(left, right)
        ]
        assert (
            not mismatches
        ), f"{actual_row[:3]} against {expected_row[:3]}: {mismatches}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    return run_sql(data_dir, build_statement(query_name))[1]


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    columns, rows = run_sql(data_dir, build_statement(query_name))
    assert df.columns == columns
    assert_same_rows(df, rows)


def evaluate(spark, column_fn, values, dtype: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {dtype}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
