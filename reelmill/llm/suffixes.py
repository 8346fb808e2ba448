"""NumPy routines for substring deduplication: selecting the suffixes to index and sorting one bucket of them.

A window is a substring of `length` bytes. Its anchor is its minimizer: among its first `span` positions, the
one whose prefix (the next `length - span + 1` bytes) has the smallest hash. Equal windows select equal prefixes
at equal offsets, and adjacent windows usually share an anchor. Only the suffixes at anchors are therefore sorted,
and each covers the windows that start between `nearest` and `farthest` bytes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelmill.llm.batches import positions_in_runs, run_starts

# Small enough for a chunk's arrays to fit in the CPU cache.
_CHUNK_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to `width`."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _prefix_hashes(data: np.ndarray, prefix_length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(prefix_length)):
        scaled = hashes[:-step] * np.uint64(
            pow(_HASH_MULTIPLIER, 2 * 3**level + 1, 1 << 64)
        )
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return np.multiply(hashes, np.uint64(_HASH_MULTIPLIER), out=hashes)


def _merge_periodic_anchors(
    data: np.ndarray, anchors: dict[str, np.ndarray], length: int
) -> dict[str, np.ndarray]:
    """Merge the anchors of periodic text (one per period) into the first, with `echo` as the distance to the last."""
    positions = anchors["place"]
    nearest = anchors["nearest"]
    farthest = anchors["farthest"]
    same_as_next = np.logical_and.reduce(
        [np.diff(anchors[key]) == 0 for key in ("row", "hash", "nearest", "farthest")]
    )
    periods = np.append(np.where(same_as_next, np.diff(positions), 0), 0)
    extents = np.zeros_like(positions)
    keep_mask = np.ones(len(positions), bool)
    starts = run_starts(periods)
    for run in np.flatnonzero(periods[starts]):
        first, last = starts[run], starts[run + 1]
        segment = data[
            positions[first]
            - farthest[first] : positions[last]
            - nearest[last]
            + length
        ]
        if np.array_equal(segment[periods[first] :], segment[: -periods[first]]):
            extents[first], keep_mask[first + 1 : last + 1] = (
                positions[last] - positions[first],
                False,
            )
    return {
        key: values[keep_mask] for key, values in (anchors | {"echo": extents}).items()
    }


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, span: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield anchors of concatenated texts: `row`, prefix `hash`, in-row `place`, `nearest`, `farthest` and `echo`."""
    position_mask = np.uint64((1 << ((1 << _CHUNK_BITS) + span).bit_length()) - 1)
    for chunk_start in range(0, len(data) - length + 1, 1 << _CHUNK_BITS):
        chunk = data[chunk_start : chunk_start + (1 << _CHUNK_BITS) + length - 1]
        hashes = _prefix_hashes(chunk, length - span + 1)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        minimizers = (minimizers & position_mask).view(np.int64)
        for boundary in (
            offsets[(offsets > chunk_start) & (offsets < chunk_start + len(chunk))]
            - chunk_start
        ):
            minimizers[max(boundary - length + 1, 0) : boundary] = -1

        starts = run_starts(minimizers)
        in_bounds = minimizers[starts] >= 0
        starts, ends = (
            starts[in_bounds],
            np.append(starts[1:], len(minimizers))[in_bounds] - 1,
        )
        pos = minimizers[starts]
        row = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        anchors = {"row": row, "hash": hashes[pos].view(np.int64), "place": pos}
        anchors = _merge_periodic_anchors(
            chunk, anchors | {"nearest": pos - ends, "farthest": pos - starts}, length
        )
        yield anchors | {
            "place": chunk_start + anchors["place"] - offsets[anchors["row"]]
        }


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows (Bentley and Sedgewick, 1997), splitting all partitions at once.

    Each unsorted partition is split three ways on one column. Only rows equal to the pivot advance to the next column.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        partition = np.repeat(np.arange(len(start)), size)
        positions = start[partition] + positions_in_runs(size)
        rows = order[positions]
        values = keys[rows, depth[partition]]
        pivots = keys[order[start + rng.integers(size)], depth][partition]
        subpartition = 3 * partition + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition, kind="stable")]
        sizes = np.bincount(subpartition, minlength=3 * len(start)).reshape(-1, 3)
        start = (start[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        size = sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


class _SortedStrings:
    """Sort `rank` and longest common prefix (LCP) array, `common`, of strings of up to `width` bytes at `starts`."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ):
        width = width // 8 * 8 + 8
        strings = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        strings *= np.arange(width) < lengths[:, None]
        order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
        mismatches = strings[order[1:]] != strings[order[:-1]]
        mismatches[:, -1] = True
        self.rank = np.argsort(order)
        self.common = np.append(0, mismatches.argmax(axis=1))
        self.longest_match = np.maximum(self.common, np.append(self.common[1:], 0))[
            self.rank
        ]

    def classes(self, depth: int, rows: np.ndarray | slice) -> np.ndarray:
        """Return equivalence class ids, which are equal for strings that share their first `depth` bytes."""
        return np.cumsum(self.common < depth)[self.rank[rows]]


def repeated_windows(
    data: np.ndarray,
    anchors: np.ndarray,
    nearest: np.ndarray,
    farthest: np.ndarray,
    length: int,
    span: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix in a bucket, return the min and max offsets of its duplicate windows and a first-occurrence flag.

    The max offset is -1 if no window is duplicated. Two windows at the same offset are equal if their suffixes
    match for the rest of the window and the preceding bytes, read backwards, match for the length of the offset.
    """
    forward = _SortedStrings(data, anchors, length - nearest, length)
    backward = _SortedStrings(data[::-1], len(data) - anchors, farthest, span - 1)

    def get_context_ids(
        forward_depth: int, backward_depth: int, rows: np.ndarray | slice
    ) -> np.ndarray:
        return forward.classes(forward_depth, rows) * (
            len(anchors) + 1
        ) + backward.classes(backward_depth, rows)

    dedup_keys = (
        get_context_ids(length, span - 1, slice(None)) * span + nearest
    ) * span + farthest
    _, first_idx, inverse, counts = np.unique(
        dedup_keys, return_index=True, return_inverse=True, return_counts=True
    )
    low = np.where(counts[inverse] > 1, nearest, span)
    high = np.where(counts[inverse] > 1, farthest, -1)

    min_offset = np.maximum(nearest, length - forward.longest_match)[first_idx]
    max_offset = np.minimum(farthest, backward.longest_match)[first_idx]
    for offset in range(span):
        rows = first_idx[(min_offset <= offset) & (offset <= max_offset)]
        if len(rows) > 1:
            window_ids = get_context_ids(length - offset, offset, rows)
            _, inverse, counts = np.unique(
                window_ids, return_inverse=True, return_counts=True
            )
            rows = rows[counts[inverse] > 1]
            low[rows], high[rows] = np.minimum(low[rows], offset), np.maximum(
                high[rows], offset
            )
    return low, high, np.isin(np.arange(len(anchors)), first_idx)
