"""Build sets of 64-bit word shingle hashes and count how many each document shares with the rest of the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    concat_bytes,
    to_list_array,
    run_starts,
    slice_text_batches,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BATCH_BYTES = 256 * 1024
_PACK_BATCH_BYTES = 8 * 1024 * 1024
_SHINGLES_PER_BUCKET = 1_000_000


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix, so that every input bit affects every output bit."""
    for shift in (32, 29):
        hashes = (hashes ^ hashes >> shift) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's start offset into it, followed by the end offset.

    Words under 16 bytes are read as two integers, with the length in the last byte. Longer ones are hashed one by one.
    """
    data, offsets = concat_bytes(
        pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, " ")
    )
    data = np.pad(data, (0, 16), constant_values=0x20)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    head, tail = (
        uint64_view[starts + skip] & _BYTE_MASKS.take(lengths - skip, mode="clip")
        for skip in (0, 8)
    )
    hashes = _mix_hashes(_mix_hashes(head) + (tail | lengths.astype(np.uint64) << 56))
    is_long, raw = lengths >= 16, data.tobytes()
    hashes[is_long] = [
        xxhash.xxh3_64_intdigest(raw[a:b])
        for a, b in zip(starts[is_long].tolist(), ends[is_long].tolist())
    ]
    return hashes, np.searchsorted(starts, offsets)


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. A shorter text's words form one shingle."""
    shingle_sets = []
    for sub_batch in slice_text_batches([batch], _HASH_BATCH_BYTES):
        word_hashes, offsets = _word_hashes(sub_batch["text"])
        ngram_hashes = [word_hashes]
        for step in range(1, width):
            ngram_hashes.append(
                (ngram_hashes[-1] ^ ngram_hashes[-1] >> 29)[:-1] * _HASH_MULTIPLIER
                + word_hashes[step:]
            )
        for start, end in pairwise(offsets.tolist()):
            extra_words = max(min(width, end - start) - 1, 0)
            hashes = np.sort(
                ngram_hashes[extra_words][start : end - extra_words].view(np.int64)
            )
            shingle_sets.append(hashes[run_starts(hashes)])
    return shingle_sets


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with `shingles`, an array of its shingle hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(_build_shingle_sets(batch, width))
            )

    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    )


def with_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with the `size` and 128-bit `digest` of its shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = _build_shingle_sets(batch, width)
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield with_size.append_column(
                "digest",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )

    return texts.mapInArrow(
        compute_digests,
        f"{texts.drop('text').schema.toDDL()}, size bigint, digest binary",
    )


def _pack_buckets(
    batch: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack one row per bucket: the low 32 bits of its shingle hashes and their delta-encoded, compressed owner ids."""
    shingle_sets = _build_shingle_sets(batch, width)
    hashes, owners = np.concatenate(shingle_sets), np.repeat(
        batch["owner"].to_numpy(), [*map(len, shingle_sets)]
    )
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    counts = np.diff(starts, append=len(order))

    # Duplicates within a batch are detected as shared in any bucket, so salt them to avoid skew from hot
    # shingles. Only one representative also goes to the unsalted bucket, to match other batches.
    salts = np.zeros_like(hashes)
    salts[order[np.repeat(counts > 1, counts)]] = hashes.sum() % num_buckets
    rep_idx = np.sort(order[starts[counts > 1]])
    hashes, owners = np.append(hashes, hashes[rep_idx]), np.append(
        owners, owners[rep_idx]
    )
    bucket = (((hashes >> 32) + np.pad(salts, (0, len(rep_idx)))) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )

    order = np.argsort(bucket, kind="stable")
    groups = [
        order[start:end]
        for start, end in pairwise([*run_starts(bucket[order]), len(order)])
    ]
    columns = {
        "bucket": [bucket[group[0]] for group in groups],
        "prints": [hashes[group].astype(np.uint32).tobytes() for group in groups],
        "owners": [
            pa.compress(np.diff(owners[group], prepend=0), "zstd", asbytes=True)
            for group in groups
        ],
    }
    return pa.record_batch(
        columns,
        pa.schema({"bucket": pa.int64(), "prints": pa.binary(), "owners": pa.binary()}),
    )


def _find_shared_shingle_owners(bucket: pa.Table) -> pa.Table:
    rows = bucket.to_pylist()
    fingerprints = np.frombuffer(b"".join(row["prints"] for row in rows), np.uint32)
    deltas = [
        np.frombuffer(
            pa.decompress(row["owners"], 2 * len(row["prints"]), "zstd"), np.int64
        )
        for row in rows
    ]
    order = np.argsort(fingerprints)
    counts = np.diff(run_starts(fingerprints[order]), append=len(order))
    return pa.table(
        {
            "owner": np.concatenate([*map(np.cumsum, deltas)])[
                order[np.repeat(counts > 1, counts)]
            ]
        }
    )


def shared_shingle_bounds(texts: DataFrame, width: int, num_shingles: int) -> DataFrame:
    """For each integer `owner`, return `shared`, an upper bound on how many of its shingles occur in another row.

    All `num_shingles` shingles in the corpus are counted, shuffling less than five bytes per shingle.
    """
    num_buckets = max(
        math.ceil(num_shingles / _SHINGLES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_buckets(batch, width, num_buckets)
            for batch in slice_text_batches(batches, _PACK_BATCH_BYTES)
        )

    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner", "text")
    packed = sorted_texts.mapInArrow(
        pack_batches, "bucket bigint, prints binary, owners binary"
    )
    shared = packed.groupBy("bucket").applyInArrow(
        _find_shared_shingle_owners, "owner bigint"
    )
    return shared.groupBy("owner").agg(F.count("*").alias("shared"))
