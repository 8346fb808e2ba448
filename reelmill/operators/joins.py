"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from reelmill.operators.columns import (
    fill_null_counts,
    quoted,
    rename_columns,
    select_ordered,
    with_computed_once,
)
from reelmill.operators.partitioning import repartition_by
from reelmill.workspace import checkpoint_with_totals, stage_by

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SALT_ROWS = 500_000

# Per-row and per-column overhead of a broadcast hash table, excluding string data.
_ROW_BYTES, _COLUMN_BYTES = 32, 8


class SizedTable(NamedTuple):
    """A materialized table with its row count and estimated broadcast size in bytes."""

    table: DataFrame
    rows: int
    size: int

    def with_table(self, table: DataFrame) -> SizedTable:
        """Reuse these statistics as upper bounds for a table that is no larger, such as a projection of this one."""
        return self._replace(table=table)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_LIMIT_BYTES


def _value_bytes(value: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in a row, in bytes."""
    if isinstance(dtype, StructType):
        field_sizes = (
            _value_bytes(f"{value}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return " + ".join([str(2 * _COLUMN_BYTES), *field_sizes])
    if isinstance(dtype, StringType):
        return f"{_COLUMN_BYTES} + zeroifnull(octet_length({value}))"
    return str(_COLUMN_BYTES)


def measure(df: DataFrame) -> SizedTable:
    """Checkpoint a table and estimate its size in one pass. Supports strings, numbers, dates and structs of them."""
    column_sizes = (
        _value_bytes(quoted(field.name), field.dataType) for field in df.schema
    )
    row_bytes = " + ".join([str(_ROW_BYTES), *column_sizes])
    table, stats = checkpoint_with_totals(
        df, size=expr(f"zeroifnull(sum({row_bytes}))")
    )
    return SizedTable(table, stats["rows"], stats["size"])


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    A `SizedTable` within the broadcast limit is broadcast, so the facts are not shuffled. Otherwise
    both sides are shuffled and adaptive query execution (AQE) splits the skewed partitions. AQE does
    that only if the join does not share its partitioning with an upstream or downstream aggregation,
    so the join key is re-derived both before and after the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(lookup, SizedTable):
        if lookup.fits_broadcast:
            return facts.join(broadcast(lookup.table), keys, how)
        lookup = lookup.table
    key = col(keys[0])
    return with_computed_once(
        facts.join(with_computed_once(lookup, keys[0], key), keys, how), keys[0], key
    )


class RepeatedLookup:
    """Joins a materialized fact table to a new lookup table on each iteration, without reshuffling the facts.

    Every broadcast goes through the driver, so the lookups of all `repeats` combined must fit the broadcast
    limit. Larger lookups are joined to facts that are bucketed once. A key with more than `SALT_ROWS` fact
    rows is salted across several buckets, and its lookup row is replicated to each.
    """

    def __init__(
        self, facts: DataFrame, key: str, repeats: int = 1, buckets: int | None = None
    ):
        self.facts = facts
        self.key = key
        self.repeats = repeats
        self.buckets = buckets

    @cached_property
    def _bucketed(self) -> DataFrame:
        hot_keys = (
            self.facts.groupBy(self.key)
            .agg(ceil(count("*") / SALT_ROWS).alias("_salt"))
            .filter("_salt > 1")
        )
        salt = pmod(xxhash64(*self.facts.columns), coalesce("_salt", lit(1)))
        salted = join_lookup(
            self.facts, measure(hot_keys), self.key, "left"
        ).withColumn("_salt", salt)
        return stage_by(salted, self.key, "_salt", buckets=self.buckets)

    def join(self, lookup: SizedTable, fact_count_col: str) -> DataFrame:
        """Inner join the facts to `lookup`, whose `fact_count_col` must hold the number of fact rows per key."""
        if lookup.size * self.repeats <= BROADCAST_LIMIT_BYTES:
            return join_lookup(self.facts, lookup, self.key)
        salts = explode(sequence(lit(0), ceil(col(fact_count_col) / SALT_ROWS) - 1))
        replicated = lookup.table.withColumn("_salt", salts).hint("shuffle_hash")
        return self._bucketed.join(replicated, [self.key, "_salt"]).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], cell_rows: int = 1000
) -> DataFrame:
    """Inner join with two-sided salting, so a key that is frequent on both sides is spread across many tasks.

    AQE sees only the size of a join's input, not its output. Each key is therefore salted into a
    grid with about `cell_rows` rows from each side per cell, and every pair of rows matches in exactly
    one cell. Rare keys have one cell and are not replicated. Both inputs are read twice.
    """
    keys = list(on)
    salted_keys = [*on, "_left", "_right"]

    def count_salts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / cell_rows).alias(name))

    salt_counts = count_salts(left, "_left_strips").join(
        count_salts(right, "_right_strips"), keys
    )

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{side}_strips"))
        other_salts = explode(sequence(lit(0), col(f"{other_side}_strips") - 1))
        salted = join_lookup(df, salt_counts, keys).select(
            *df.columns, salt.alias(side), other_salts.alias(other_side)
        )
        return repartition_by(salted, *salted_keys)

    return (
        add_salts(left, "_left", "_right")
        .join(add_salts(right, "_right", "_left"), salted_keys)
        .drop("_left", "_right")
    )


def suffix_overlaps(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the columns present on both sides, except the join key."""
    shared_cols = (set(left.columns) & set(right.columns)) - {on}
    return tuple(
        (
            rename_columns(df, {name: name + suffix for name in shared_cols})
            if suffix
            else df
        )
        for df, suffix in zip((left, right), suffixes)
    )


def join_sources(
    left: DataFrame, right: DataFrame, on: str, null_safe: bool = False
) -> DataFrame:
    """Inner join on one key; duplicate keys fan out. Null keys match each other only if `null_safe`."""
    if not null_safe:
        return left.join(right, on)
    right = right.withColumnRenamed(on, "_right_key")
    return left.join(right, col(on).eqNullSafe(col("_right_key"))).drop("_right_key")


def attach_histogram(
    movies: DataFrame, histogram: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Left join the histogram's count columns to `movies`, filling unmatched rows with zeros."""
    count_cols = [name for name in histogram.columns if name != right_on]
    joined = join_lookup(
        movies, histogram.withColumnRenamed(right_on, left_on), left_on, "left"
    )
    return fill_null_counts(
        select_ordered(joined, [*movies.columns, *count_cols]), count_cols
    )
