"""Validate raw catalog rows and cast them to typed entries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from reelmill.errors import InvalidValueError
from reelmill.functions.casts import (
    strict_date,
    strict_int,
    strict_number,
    strict_optional_int,
    text_flag,
)
from reelmill.functions.text import empty_to_null
from reelmill.operators.columns import filter_adult, require_columns, with_computed_once
from reelmill.operators.quality import (
    get_failed_checks,
    filter_valid_rows,
    split_rejects,
)
from reelmill.schemas import CATALOG_COLUMNS
from reelmill.sinks.folder import FolderStore
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently

ENTRY_COLUMNS = (
    "id",
    "imdb_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "budget",
    "revenue",
    "runtime",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "video",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "production_companies",
    "production_countries",
)

_COLUMN_CASTS = {
    "id": strict_optional_int,
    "budget": strict_int,
    "revenue": strict_number,
    "runtime": strict_number,
    "release_date": strict_date,
    "popularity": strict_number,
    "vote_average": strict_number,
    "vote_count": strict_optional_int,
}


@cache
def _build_typed_struct() -> Column:
    return struct(
        *(cast.value(col(name)).alias(name) for name, cast in _COLUMN_CASTS.items())
    )


def with_typed_values(raw_df: DataFrame, source: str) -> DataFrame:
    """Check for required columns and add the `typed` struct used by `value_checks` and `typed_columns`."""
    require_columns(raw_df.columns, CATALOG_COLUMNS, source)
    return with_computed_once(raw_df, "typed", _build_typed_struct())


@cache
def typed_columns() -> list[Column]:
    """Return the typed column expressions for `ENTRY_COLUMNS`."""

    def get_typed_column(name: str) -> Column:
        if name in _COLUMN_CASTS:
            return col(f"typed.{name}")
        return (text_flag if name == "video" else empty_to_null)(col(name)).alias(name)

    return [get_typed_column(name) for name in ENTRY_COLUMNS]


@cache
def value_checks() -> dict[str, tuple[Column, Column]]:
    """Map each cast column to its raw value and failure reason, as expected by `split_rejects`."""
    return {
        name: (col(name), cast.fault(col(name), col(f"typed.{name}")))
        for name, cast in _COLUMN_CASTS.items()
    }


def _exclude_adult(raw_df: DataFrame) -> DataFrame:
    """Apply the adult filter before validation: it also drops misaligned rows, whose cast errors would be noise."""
    return filter_adult(with_typed_values(raw_df, "the catalog"))


def split_catalog(
    raw_df: DataFrame, keys: Sequence[str] = ("row_no",)
) -> tuple[DataFrame, DataFrame]:
    """Split non-adult rows into valid typed entries and rejects, with one reject row per invalid value."""
    valid_rows, rejects = split_rejects(_exclude_adult(raw_df), value_checks(), keys)
    return valid_rows.select(*keys, *typed_columns()), rejects


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise `InvalidValueError` if `split_catalog` produced rejects, with a sample value per column and reason."""
    summary = (
        rejects.groupBy("column_name", "reason")
        .agg(F.min("raw_value"), count("*"))
        .collect()
    )
    errors = [
        f"{name} holds {value!r} ({reason} in {row_count} row(s))"
        for name, reason, value, row_count in summary
    ]
    if errors:
        raise InvalidValueError(f"catalog column {', '.join(sorted(errors))}")


def clean_catalog(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed non-adult entries. Invalid rows are dropped, or raise `InvalidValueError` if `strict`."""
    non_adult_rows = _exclude_adult(raw_df)
    if strict:
        raise_on_rejects(get_failed_checks(non_adult_rows, value_checks(), ["row_no"]))
    return filter_valid_rows(non_adult_rows, value_checks()).select(
        "row_no", *typed_columns()
    )


def store_validated_entries(
    store: FolderStore, catalog: DataFrame, updates: DataFrame
) -> None:
    """Write valid catalog and update log rows to `entries`, and validation failures to `entry_rejects`."""
    for source, raw_df in (("the catalog", catalog), ("the update log", updates)):
        require_columns(raw_df.columns, CATALOG_COLUMNS, source)
    combined = catalog.selectExpr(
        "'catalog' AS origin", "row_no AS entry_no", *CATALOG_COLUMNS
    ).union(updates.selectExpr("'update'", "update_no", *CATALOG_COLUMNS).distinct())
    entries, rejects = split_catalog(combined, ["origin", "entry_no"])
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace("entries", entries),
            lambda: commit.replace("entry_rejects", rejects),
        )


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog, excluding adult, misaligned and invalid rows."""
    return clean_catalog(read_table(spark, data_dir, "film_catalog"))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the catalog and its updates that fails type casting."""
    store = FolderStore.scratch(spark, "checked-entries")
    store_validated_entries(
        store,
        read_table(spark, data_dir, "film_catalog"),
        read_table(spark, data_dir, "catalog_updates"),
    )
    return store.read("entry_rejects")
