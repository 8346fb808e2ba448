"""Narrow transformations on typed tables. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, to_json, when
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from reelmill.errors import MissingColumnError
from reelmill.functions.money import parse_money
from reelmill.functions.text import flatten_text


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str = "the table"
) -> None:
    """Raise `MissingColumnError` listing any required columns that are missing. Names are case-sensitive."""
    present = set(available)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without downstream filters re-evaluating its expression.

    Catalyst pushes a filter below a projection by inlining the projected expression everywhere
    the filter references it. A single-element generator blocks that pushdown; filters on other
    columns are still pushed down.
    """
    return df.withColumn(name, explode(array(value)))


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], name: str, value: str
) -> DataFrame:
    """Like `unpivot`, but preserve the partitioning, so grouping by `id_cols` needs no extra shuffle."""
    pairs = ", ".join(f"'{column}', {column}" for column in cols)
    return df.selectExpr(*id_cols, f"stack({len(cols)}, {pairs}) AS ({name}, {value})")


def select_ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select `cols` in the given order. Raise if a column is missing."""
    require_columns(df.columns, cols)
    return df.selectExpr(*map(quoted, cols))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `DataFrame.withColumnsRenamed`, raise if a column is missing."""
    require_columns(df.columns, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise if a column is missing."""
    require_columns(df.columns, cols)
    return df.drop(*cols)


def value_column_name(prefix: str, value: object, decimal_sep: str = "_") -> str:
    """Build a column name from a pivot value, e.g. `rating_4_5` for 4.5 and `rating_minus_1_0` for -1.0."""
    return prefix + str(value).replace(".", decimal_sep).replace("-", "minus_").replace(
        "+", ""
    )


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str], decimal_sep: str = "_"
) -> DataFrame:
    """Prefix and sanitize pivoted columns, which are named after raw values. Columns in `exclude` are unchanged."""
    return df.toDF(
        *(
            name if name in exclude else value_column_name(prefix, name, decimal_sep)
            for name in df.columns
        )
    )


def derive_where_present(
    df: DataFrame, src: str, dst: str, transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace `src` with a derived column `dst`, preserving nulls. Names that differ only in case are supported."""
    require_columns(df.columns, [src])
    source = col(quoted(src))
    derived = df.withColumn(src, when(source.isNotNull(), transform(source)))
    return derived if src == dst else derived.withColumnRenamed(src, dst)


def clean_money_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Replace a column of scraped cells with their parsed dollar amounts."""
    return derive_where_present(
        df, src, dst, lambda cell: parse_money(flatten_text(cell))
    )


def filter_adult(df: DataFrame) -> DataFrame:
    """Keep rows whose `adult` is exactly `False`, then drop the column. This also removes rows with shifted fields."""
    return df.filter(col("adult") == "False").drop("adult")


def is_date_conflict(
    late_col: str, after: date, early_col: str, before: date
) -> Column:
    """Return whether `late_col` is later than `after` and `early_col` is earlier than `before`. Never null."""
    conflict = (col(late_col) > after.isoformat()) & (
        col(early_col) < before.isoformat()
    )
    return coalesce(conflict, lit(False))


def drop_date_conflicts(
    df: DataFrame, late_col: str, after: date, early_col: str, before: date
) -> DataFrame:
    """Drop rows whose two dates cannot belong to the same movie. Rows with a null date are kept."""
    return df.filter(~is_date_conflict(late_col, after, early_col, before))


def fill_zero_from(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace zeros in each column with its fallback column, even if that is null, then drop the fallbacks.

    Unlike with `coalesce`, a null in the primary column stays null.
    """
    filled = {
        primary: when(col(primary) == 0, col(fallback)).otherwise(col(primary))
        for primary, fallback in fallbacks.items()
    }
    return df.withColumns(filled).drop(*fallbacks.values())


def fill_null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with 0 in the given columns only."""
    return df.fillna(0, subset=[quoted(name) for name in cols])


def encode_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map, struct and variant columns to JSON, for sinks that only support flat schemas."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    return (
        df.withColumns({name: to_json(quoted(name)) for name in nested_cols})
        if nested_cols
        else df
    )
