"""Transformations on semi-structured records: tables with a `rec` column of type `map<string, variant>`.

Keys only become column names in the last step, so keys that differ only in case or spaces never collide.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    explode,
    flatten,
    inline,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    struct,
    transform,
    transform_values,
    when,
)

from reelmill.functions.expressions import constant_array
from reelmill.functions.json_text import first_present, is_filled, to_cell
from reelmill.operators.aggregates import MAX_NULL_FRACTION, column_values, is_dense

# Column metadata field in which `records_to_table` stores the original record key.
KEY_METADATA = "record_key"


def has_any_key(keys: Sequence[str]) -> Column:
    """Return whether the record contains any of `keys`, even with a JSON null value."""
    return reduce(or_, (map_contains_key("rec", key) for key in keys))


def filter_key_presence(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the records whose keys satisfy `any_of`, `all_of` and `none_of`. Null records are dropped."""
    conditions = [col("rec").isNotNull(), *(has_any_key([key]) for key in all_of)]
    if any_of:
        conditions.append(has_any_key(any_of))
    if none_of:
        conditions.append(~has_any_key(none_of))
    return df.filter(reduce(and_, conditions))


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], map_col: str) -> DataFrame:
    """Move `keys` out of the record into `map_col`, which is null if none of them is present."""
    key_array = constant_array(keys)
    extracted = map_filter("rec", lambda key, _: array_contains(key_array, key))
    remaining = map_filter("rec", lambda key, _: ~array_contains(key_array, key))
    return df.withColumns(
        {
            map_col: when(arrays_overlap(map_keys("rec"), key_array), extracted),
            "rec": remaining,
        }
    )


def merge_synonym_keys(df: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Merge synonyms into their target key.

    `rules` lists each target's synonyms, highest priority first; the target key itself has the lowest.
    The highest-priority key present supplies the value, even if it is null, and the others are dropped.
    """
    record = col("rec")
    candidate_keys = constant_array(
        [[*synonyms, target] for target, synonyms in rules.items()], "array<string>"
    )
    unmapped = map_filter(
        record, lambda key, _: ~array_contains(flatten(candidate_keys), key)
    )
    resolved_values = transform(
        candidate_keys, lambda keys: first_present(record, keys)
    )
    merged = map_filter(
        map_from_arrays(constant_array(rules), resolved_values),
        lambda _, value: value.isNotNull(),
    )
    return df.withColumn("rec", map_concat(unmapped, merged))


def _column_names(keys: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Return a unique, sanitized, lowercase column name for each key, avoiding `reserved` names."""
    used = {name.lower() for name in reserved}
    names = []
    for key in keys:
        base_name = re.sub("[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        name, suffix = base_name, 1
        while name in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name)
        names.append(name)
    return names


def records_to_table(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Flatten `rec` into one column of cells per key. `keys` defaults to every key found in any record.

    Column names are sanitized to suit any table format, and the original key is stored in the column metadata.
    """
    if keys is None:
        keys = column_values(df.select(explode(map_keys("rec")).alias("key")), "key")
    other_cols = [name for name in df.columns if name != "rec"]
    cells = df.withColumn(
        "rec", transform_values("rec", lambda _, value: to_cell(value))
    )
    record = col("rec")
    fields = [
        record[key].alias(name, metadata={KEY_METADATA: key})
        for key, name in zip(keys, _column_names(keys, other_cols))
    ]
    return cells.select(*other_cols, *fields)


def prune_sparse_columns(
    df: DataFrame,
    max_null_fraction: float = MAX_NULL_FRACTION,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Apply `records_to_table`, omitting keys in `skip` and keys whose null fraction is at least `max_null_fraction`.

    `df` is read three times. Each retained key is populated in a minimum fraction of the records, so the
    number of keys collected to the driver is bounded by a multiple of the average number per record.
    """
    row_count = lit(df.count()).cast("bigint")
    non_null_counts = (
        df.select(explode("rec")).filter(is_filled(col("value"))).groupBy("key").count()
    )
    dense_keys = non_null_counts.filter(
        is_dense(row_count - col("count"), row_count, max_null_fraction)
    ).collect()
    return records_to_table(
        df, sorted(row.key for row in dense_keys if row.key not in skip)
    )


def table_to_cells(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the output of `records_to_table` into one `field_name` and `cell` row per record and key."""
    pairs = [
        struct(
            lit(field.metadata[KEY_METADATA]).alias("field_name"),
            col(field.name).alias("cell"),
        )
        for field in df.schema
        if KEY_METADATA in field.metadata
    ]
    return df.select(
        *id_cols,
        inline(
            array(*pairs).cast("array<struct<field_name:string,cell:array<string>>>")
        ),
    )
