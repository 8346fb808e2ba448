"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Every text that matches a regex also
satisfies its query, so texts that fail the query can be skipped. Trigrams are bytes, with A-Z lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.batches import concat_bytes

_MAX_STRINGS = 32
_MAX_CLASS_MEMBERS = 8


class Query(NamedTuple):
    """An AND of `parts` if `needs_all` is true, otherwise an OR. Each part is a trigram or a nested query."""

    needs_all: bool
    parts: tuple[bytes | Query, ...]

    def trigrams(self) -> Iterator[bytes]:
        for part in self.parts:
            yield from [part] if isinstance(part, bytes) else part.trigrams()


MATCH_ALL = Query(True, ())

# Analysis result for a subexpression: the small set of strings it can match, or a query as a fallback.
RegexInfo = set[bytes] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, tuple(query for query in queries if query != MATCH_ALL))


def _any_of(queries: Iterable[Query]) -> Query:
    queries = tuple(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _as_query(known: RegexInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _analyze_character_class(members: list, flags: int) -> RegexInfo:
    if len(members) > _MAX_CLASS_MEMBERS or any(
        opcode is not syntax.LITERAL for opcode, _ in members
    ):
        return MATCH_ALL
    chars = [chr(code) for _, code in members]
    # With Unicode case folding, i, k and s also match non-ASCII letters, which the index does not case-fold.
    uses_unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if uses_unicode_folding and any(
        not char.isascii() or char in "iksIKS" for char in chars
    ):
        return MATCH_ALL
    return {char.encode().lower() for char in chars}


def _analyze_element(opcode, value, flags: int) -> RegexInfo:
    if opcode is syntax.LITERAL:
        return _analyze_character_class([(opcode, value)], flags)
    if opcode is syntax.IN:
        return _analyze_character_class(value, flags)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added, removed, body = value
        return _analyze_sequence(
            body,
            (flags | added) & ~removed & ~(re.ASCII.value if added & re.UNICODE else 0),
        )
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch, flags) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_info = _analyze_sequence(body, flags)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body_info, set):
            return body_info | {b""}
        return _as_query(body_info) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(elements: Iterable, flags: int) -> RegexInfo:
    """Take the cross product of adjacent string sets while it stays small. Each finished set adds an AND condition."""
    conditions, exact_strings = [], {b""}
    for opcode, value in elements:
        info = _analyze_element(opcode, value, flags)
        if not isinstance(info, set):
            conditions, exact_strings = [*conditions, exact_strings, info], {b""}
        elif len(exact_strings) * len(info) > _MAX_STRINGS:
            conditions, exact_strings = [*conditions, exact_strings], info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*conditions, exact_strings]))
        if conditions
        else exact_strings
    )


def trigram_query(pattern: re.Pattern) -> Query:
    """Return the query a text must satisfy to match `pattern`, or `MATCH_ALL` if no trigram is required."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """Inverted index from each given trigram to the sorted row indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self.size = len(texts)
        codes = {trigram: int.from_bytes(trigram) for trigram in trigrams}
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(codes.values())] = True

        data, offsets = concat_bytes(pc.ascii_lower(texts))
        data = data.astype(np.uint32)
        text_codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(is_indexed[text_codes])
        row_idx = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + 3 <= offsets[row_idx + 1]
        entries = np.unique(
            text_codes[positions[in_bounds]].astype(np.int64) << 32 | row_idx[in_bounds]
        )
        self.postings = {
            trigram: entries[
                slice(*np.searchsorted(entries, [code << 32, code + 1 << 32]))
            ]
            & 0xFFFFFFFF
            for trigram, code in codes.items()
        }

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the row indices of the texts that satisfy `query`."""
        if isinstance(query, bytes):
            return self.postings[query]
        if not query.parts:
            return np.arange(self.size)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            map(self.candidates, query.parts),
        )
