"""Helpers for processing size-bounded Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_SLICE_BYTES = 2 * 1024 * 1024


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries. Each slice has under `size` bytes of `text`, excluding its last row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, end in pairwise(
            [*run_starts((np.cumsum(lengths) - lengths) // size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )


def to_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert a numeric Arrow list array to one NumPy array per row. Null rows become empty arrays."""
    values = lists.flatten().to_numpy()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in pairwise([0, *ends])]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given the lengths of consecutive runs."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
