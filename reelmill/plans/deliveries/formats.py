"""Validate delivered files against the expected format before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    expr,
    lit,
    size,
    split,
    substring_index,
    transform,
)

from reelmill.functions.csv_text import strip_quotes
from reelmill.functions.expressions import constant_array
from reelmill.functions.json_text import array_elements
from reelmill.schemas import CATALOG_COLUMNS, VOTE_HEADER
from reelmill.sources.ratings import HEADER_LINE, header_text
from reelmill.sources.tables import read_table


def _check_headers(
    first_lines: DataFrame,
    origin: str,
    expected_columns: Sequence[str],
    is_accepted: Column,
) -> DataFrame:
    """Compare headers with `expected_columns`. `is_accepted` is a predicate on the `header` or `missing` column."""
    actual = array_remove(transform(split("header", ","), strip_quotes), "")
    expected = constant_array(expected_columns)
    header_diff = first_lines.withColumn(
        "header", header_text(expr("coalesce(first_line, '')"))
    ).withColumns(
        {
            "missing": array_except(expected, actual),
            "extra": array_except(actual, expected),
        }
    )
    return header_diff.withColumn("accepted", is_accepted).selectExpr(
        f"'{origin}' AS origin",
        "file_name",
        "accepted",
        "array_join(sort_array(missing), ',') AS missing_columns",
        "array_join(sort_array(extra), ',') AS extra_columns",
    )


def check_formats(
    scrape_files: DataFrame, catalog_files: DataFrame, rating_lines: DataFrame
) -> DataFrame:
    """Return one row per file with its `accepted` flag and its missing and unexpected columns."""
    catalog_headers = catalog_files.select(
        "file_name", substring_index("content", "\n", 1).alias("first_line")
    )
    rating_headers = (
        rating_lines.select("file_name")
        .distinct()
        .join(
            rating_lines.filter("line_no = 1").selectExpr(
                "file_name", "line_text AS first_line"
            ),
            "file_name",
            "left",
        )
    )
    is_array = array_elements(col("content")).isNotNull()
    return (
        _check_headers(
            catalog_headers, "catalog", CATALOG_COLUMNS, size("missing") == 0
        )
        .union(
            _check_headers(
                rating_headers, "ratings", VOTE_HEADER, col("header") == HEADER_LINE
            )
        )
        .union(
            scrape_files.select(lit("wiki"), "file_name", is_array, lit(""), lit(""))
        )
    )


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered files match the expected format and how the others differ."""
    table_names = ("wiki_files", "catalog_files", "rating_lines")
    return check_formats(*(read_table(spark, data_dir, name) for name in table_names))
