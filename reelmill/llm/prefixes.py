"""Adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012) on blocks of sets.

With tokens in a global order, rarest first, two sets that share at least o tokens have their first m common
tokens within the first n - o + m of each set. A longer prefix reads more postings, but allows pairs with fewer
than m matches to be pruned. Tokens unique to one set sort first and are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmill.llm.batches import to_numpy_rows, run_starts

MAX_REQUIRED_MATCHES = 8

_MATRIX_COLUMNS = 4096


def choose_prefix(
    frequencies: np.ndarray, set_size: int, threshold_pct: int
) -> tuple[int, int]:
    """Return the lowest-cost prefix length and its required match count, given a set's shared token frequencies.

    The cost is the number of postings read plus `set_size` per candidate. If m matches are required, there is
    at most one candidate per m postings.
    """
    min_overlap = -(-threshold_pct * set_size // 100)
    required_matches = np.arange(1, min(MAX_REQUIRED_MATCHES, min_overlap) + 1)
    prefix_lengths = len(frequencies) - min_overlap + required_matches
    postings = np.cumsum(frequencies - 1.0)[prefix_lengths - 1]
    best_idx = np.argmin(postings + set_size * postings / required_matches)
    return int(prefix_lengths[best_idx]), int(required_matches[best_idx])


class Block(NamedTuple):
    """A batch of sets and their shared `tokens`. Sets with the same `label` are already known to be connected."""

    label: np.ndarray
    size: np.ndarray
    prefix: np.ndarray
    matches: np.ndarray
    tokens: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray) -> Block:
        numeric_fields = (members.field(name).to_numpy() for name in cls._fields[:-1])
        return cls(*numeric_fields, to_numpy_rows(members.field("tokens")))

    def prefixes(self) -> list[np.ndarray]:
        return [tokens[:length] for tokens, length in zip(self.tokens, self.prefix)]


def _count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right sets."""
    vocabulary = np.sort(np.concatenate(left))
    vocabulary = vocabulary[run_starts(vocabulary)]

    def iter_incidence_matrices(sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])
        columns = np.searchsorted(vocabulary, tokens) % len(vocabulary)
        in_vocabulary = vocabulary[columns] == tokens
        rows, (chunk_ids, columns) = rows[in_vocabulary], np.divmod(
            columns[in_vocabulary], _MATRIX_COLUMNS
        )
        for chunk_id, offset in enumerate(range(0, len(vocabulary), _MATRIX_COLUMNS)):
            matrix = np.zeros(
                (len(sets), min(_MATRIX_COLUMNS, len(vocabulary) - offset)), np.float32
            )
            in_chunk = chunk_ids == chunk_id
            matrix[rows[in_chunk], columns[in_chunk]] = 1
            yield matrix

    return sum(
        (left_chunk @ right_chunk.T).astype(np.int64)
        for left_chunk, right_chunk in zip(
            iter_incidence_matrices(left), iter_incidence_matrices(right)
        )
    )


def find_similar_pairs(
    left: Block, right: Block, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find pairs with different labels and a Jaccard similarity of at least `threshold_pct` percent.

    Return their left indices, right indices and similarities.
    """
    candidates = _count_overlaps(left.prefixes(), right.prefixes()) >= np.minimum.outer(
        left.matches, right.matches
    )
    candidates &= np.not_equal.outer(left.label, right.label)
    candidates &= 100 * np.minimum.outer(
        left.size, right.size
    ) >= threshold_pct * np.maximum.outer(left.size, right.size)
    left_idx, right_idx = np.nonzero(candidates)
    if not len(left_idx):
        return left_idx, right_idx, np.empty(0)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlaps = _count_overlaps(
        [left.tokens[row] for row in rows], [right.tokens[column] for column in columns]
    )
    intersection = overlaps[
        np.searchsorted(rows, left_idx), np.searchsorted(columns, right_idx)
    ]
    union = left.size[left_idx] + right.size[right_idx] - intersection
    is_similar = 100 * intersection >= threshold_pct * union
    return (
        left_idx[is_similar],
        right_idx[is_similar],
        (intersection / union)[is_similar],
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
