"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelmill.operators.columns import quoted

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indexes(count: Column) -> Column:
    """Return the indexes 0 to `count - 1`. If `count <= 0` the array is empty, whereas `sequence` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle_hashes(tokens: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of each shingle of `shingle_size` consecutive tokens, in order.

    `tokens` is referenced many times, so bind it with `let` to avoid recomputing it.
    """
    starts = indexes(size(tokens) - shingle_size + 1)
    return transform(
        starts,
        lambda start: xxhash64(
            *(tokens[start + offset] for offset in range(shingle_size))
        ),
    )


def row_key() -> Column:
    """Build a document join key that works even with null or duplicate ids. Duplicate rows share a key.

    The fields are nullable to match the stored schema. Otherwise a join would cast one side and reshuffle it.
    """
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row because Catalyst does not inline generators into later filters or projections.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text` and recompute `n_chars` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else updated
    )
