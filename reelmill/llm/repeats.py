"""Exact substring deduplication: remove all long repeated passages from a corpus using a sparse suffix array.

1. Suffixes start at anchors (see `suffixes`). A suffix with a unique prefix (`lead`) cannot match, so it is
   pruned by hash before its bytes are extracted. For identical texts, only one copy's suffixes are kept.
2. The remaining suffixes are extracted, range-partitioned by prefix using sampled boundaries, and sorted in
   buckets of bounded size by multikey quicksort.
3. Boundaries may split the suffixes of a hot prefix, which spreads a common passage across tasks. Runs at the
   ends of buckets are deduplicated and compared across boundaries by re-sorting with longer prefixes, until
   a prefix covers a whole window and equal prefixes are true duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelmill.functions.expressions import let
from reelmill.llm.batches import concat_bytes, slice_text_batches
from reelmill.llm.columns import ROW_KEY_TYPE, indexes, row_key, text_or_empty
from reelmill.llm.staging import materialize_and_clean_shuffle
from reelmill.llm.suffixes import find_anchors, repeated_windows
from reelmill.operators.joins import join_lookup
from reelmill.workspace import stage

_ANCHOR_FIELDS = ("place", "nearest", "farthest", "echo")
_ANCHOR_SCHEMA = ", ".join(f"{name} int" for name in _ANCHOR_FIELDS)


def _extract_anchors(texts: DataFrame, length: int, span: int) -> DataFrame:
    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            if chunks := list(find_anchors(*concat_bytes(batch["text"]), length, span)):
                anchors = {
                    name: np.concatenate([chunk[name] for chunk in chunks])
                    for name in chunks[0]
                }
                int_fields = {
                    name: anchors[name].astype(np.int32) for name in _ANCHOR_FIELDS
                }
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(anchors["row"]),
                        "hash": anchors["hash"],
                        **int_fields,
                    }
                )

    return texts.mapInArrow(
        extract_from_batches, f"key {ROW_KEY_TYPE}, hash bigint, {_ANCHOR_SCHEMA}"
    )


def _find_shared_anchors(anchors: DataFrame, hot_from: int) -> DataFrame:
    """Collect the `anchors` with a repeated prefix per `key`. Prefixes seen more than `hot_from` times are `hot`."""
    prefix_counts = anchors.groupBy("hash").agg(
        count("*").alias("copies"), F.max("echo").alias("echo")
    )
    shared_prefixes = prefix_counts.filter("copies > 1 OR echo > 0").selectExpr(
        "hash", f"copies > {hot_from} AS hot"
    )
    shared_anchors = join_lookup(anchors, shared_prefixes, "hash")
    return shared_anchors.groupBy("key").agg(
        collect_set(struct(*_ANCHOR_FIELDS, "hot")).alias("anchors")
    )


def _find_exact_duplicates(texts: DataFrame, length: int) -> DataFrame:
    """Return duplicate texts as full-length spans. All but one copy are marked `spare`, as they add no new suffixes."""
    digests = stage(
        texts.selectExpr(
            "key",
            "0 AS start",
            "octet_length(text) AS end",
            "unhex(sha2(text, 256)) digest",
        )
    )
    groups = (
        digests.filter(col("end") >= length)
        .groupBy("digest")
        .agg(F.min("key"), count("*"))
    )
    duplicate_groups = groups.toDF("digest", "first", "copies").filter("copies > 1")
    return join_lookup(digests, duplicate_groups, "digest").selectExpr(
        "key", "start", "end", "key <> first AS spare"
    )


def _extract_suffixes(
    data: Column, base_offset: Column, anchors: Column, length: int, span: int
) -> Column:
    """Emit one row per anchor with its prefix (`lead`) and the bytes its windows cover (`piece`).

    `data` starts at byte `base_offset` of the text.
    """

    def extract_suffix(source: Column, anchor: Column) -> Column:
        pos = anchor["place"] - base_offset + 1
        nearest = anchor["nearest"]
        farthest = anchor["farthest"]
        return struct(
            *(anchor[name].alias(name) for name in (*_ANCHOR_FIELDS, "hot")),
            source.substr(pos, lit(length - span + 1)).alias("lead"),
            source.substr(pos - farthest, farthest - nearest + length).alias("piece"),
        )

    return inline(
        let(
            data,
            lambda source: transform(
                anchors, lambda anchor: extract_suffix(source, anchor)
            ),
        )
    )


def _with_longer_prefixes(suffixes: DataFrame, length: int, span: int) -> DataFrame:
    """Extend prefixes by reassigning windows, `span` offsets at a time, to correspondingly earlier suffixes."""
    anchors = expr(
        f"""transform(sequence(int(nearest DIV {span}) * {span}, farthest, {span}), back -> struct(
            place - back AS place, greatest(nearest - back, 0) AS nearest,
            least(farthest - back, {span - 1}) AS farthest, 0 AS echo, true AS hot))"""
    )
    return suffixes.select(
        "key",
        _extract_suffixes(
            col("piece"), expr("place - farthest"), anchors, length, span
        ),
    )


def _rebatch_suffixes(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch prefix-sorted suffixes to about `target_rows` rows each. Only hot prefixes are split across batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) > target_rows:
            combined = pa.concat_batches(pending)
            prefixes = combined["lead"]
            split_idx = (
                target_rows
                if combined["hot"][target_rows].as_py()
                else pc.index(prefixes, prefixes[target_rows]).as_py()
            )
            if not split_idx:
                break
            yield combined.slice(0, split_idx)
            pending = [combined.slice(split_idx)]
    if pending:
        yield pa.concat_batches(pending)


def _sort_suffixes(
    suffixes: DataFrame, length: int, span: int, bucket_rows: int
) -> DataFrame:
    """Sort suffixes and return those that have a repeated span (`start` to `end`) or lie at a bucket boundary.

    Boundary suffixes keep their bytes for the next pass.
    """

    def process_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
        position, nearest, farthest, period = (
            bucket[name].to_numpy() for name in _ANCHOR_FIELDS
        )
        data, offsets = concat_bytes(bucket["piece"])
        low, high, is_first = repeated_windows(
            data, offsets[:-1] + farthest, nearest, farthest, length, span
        )
        low = np.where(period > 0, nearest - period, low)
        high = np.where(period > 0, farthest, high)
        prefixes = bucket["lead"]
        at_boundary = is_first & np.asarray(
            pc.and_(
                bucket["hot"], pc.is_in(prefixes, prefixes.take([0, len(prefixes) - 1]))
            )
        )
        boundary_idx = pa.array(np.arange(len(bucket)), mask=~at_boundary)
        output_cols = {
            **{name: bucket[name] for name in ("key", *_ANCHOR_FIELDS)},
            **{name: bucket[name].take(boundary_idx) for name in ("lead", "piece")},
            "start": pa.array(position - high, pa.int32(), mask=high < 0),
            "end": pa.array(position - low + length, pa.int32(), mask=high < 0),
        }
        return pa.record_batch(output_cols).filter(at_boundary | (high >= 0))

    salt = when(col("hot"), xxhash64("key", "place"))
    partitioned = suffixes.repartitionByRange("lead", salt).sortWithinPartitions("lead")
    schema = f"key {ROW_KEY_TYPE}, {_ANCHOR_SCHEMA}, lead binary, piece binary, start int, end int"
    return partitioned.mapInArrow(
        lambda batches: map(process_bucket, _rebatch_suffixes(batches, bucket_rows)),
        schema,
    )


def _find_repeated_spans(texts: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) that together cover exactly the repeated windows."""
    fanout = max(math.isqrt(length * 3 // 4), 1)
    duplicates = stage(_find_exact_duplicates(texts, length))
    shared_anchors = _find_shared_anchors(
        stage(_extract_anchors(texts, length, fanout**2)), hot_from=bucket_rows // 8
    )
    anchored_texts = texts.dropDuplicates(["key"]).join(
        materialize_and_clean_shuffle(
            shared_anchors.join(duplicates.filter("spare"), "key", "anti")
        ),
        "key",
    )
    suffixes = _extract_suffixes(
        col("text").cast("binary"), lit(0), col("anchors"), length, fanout**2
    )
    passes = [
        materialize_and_clean_shuffle(
            _sort_suffixes(
                materialize_and_clean_shuffle(anchored_texts.select("key", suffixes)),
                length,
                fanout**2,
                bucket_rows,
            )
        )
    ]
    for span in (fanout, 1):
        extended = _with_longer_prefixes(passes[-1].dropna(subset="lead"), length, span)
        passes.append(
            materialize_and_clean_shuffle(
                _sort_suffixes(extended, length, span, bucket_rows)
            )
        )

    # At most two full windows per bucket remain.
    remaining = (
        passes[-1]
        .dropna(subset="lead")
        .withColumn("copies", count("*").over(Window.partitionBy("lead")))
    )
    cross_bucket_spans = remaining.filter("copies > 1").selectExpr(
        "key", "place AS start", f"place + {length} AS end"
    )
    span_dfs = (
        spans.dropna(subset="start").select(cross_bucket_spans.columns)
        for spans in (duplicates, *passes)
    )
    return reduce(DataFrame.union, span_dfs, cross_bucket_spans)


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends.

    A new span begins wherever a start exceeds the previous end.
    """
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(i: Column) -> Column:
        start = zeroifnull(get(spans, i - 1)["end"])
        end = coalesce(get(spans, i)["start"], octet_length(data))
        return data.substr(start + 1, end - start).cast("string")

    return array_join(transform(indexes(size(spans) + 1), extract_gap), "").cast(
        "binary"
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_rows: int = 30_000
) -> DataFrame:
    """Remove duplicate substrings of at least `length` bytes from `docs`.

    Return one row per input row with `doc_id`, `n_bytes`, the `removed` spans, the `kept` bytes and their
    decoded `text`.

    A byte of the UTF-8 text is removed if it lies in a `length`-byte substring that also occurs at another position,
    in the same or another document. All occurrences are removed. Spans have a `start` and an exclusive `end`, and
    partially removed characters become U+FFFD in `text`. `bucket_rows` bounds task memory and never affects the result.

    Null text is treated as empty, and identical rows count as duplicates of each other. Null ids are kept, empty
    input gives an empty result, and other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    bounds = [sort_array(col("spans")[name]) for name in ("start", "end")]
    merged = let(
        bounds[0], lambda starts: let(bounds[1], lambda ends: _merged(starts, ends))
    )
    spans_by_key = _find_repeated_spans(texts, length, bucket_rows).groupBy("key")
    removed_spans = spans_by_key.agg(
        collect_set(struct("start", "end")).alias("spans")
    ).select("key", merged.alias("removed"))
    texts_with_spans = texts.join(removed_spans, "key", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    remaining_bytes = let(
        col("text").cast("binary"), lambda data: _remove_spans(data, col("removed"))
    )
    n_bytes = octet_length("text").cast("bigint")
    cleaned = texts_with_spans.select(
        "key.doc_id", n_bytes.alias("n_bytes"), "removed", remaining_bytes.alias("kept")
    )
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))
