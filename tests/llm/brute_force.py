"""Exact brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = [token.encode().lower() for token in words(text)]
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(
    texts: list[str | None], percent: int = 75, width: int = 5
) -> set[tuple[int, int]]:
    """Return the index pairs of texts whose shingle Jaccard similarity meets the `percent` threshold."""
    sets = [shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    return {
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def components(rows: list[tuple], percent: int = 75, width: int = 5) -> list[tuple]:
    """For each (id, text) row, return its ID, its shingle count and the minimum ID in its connected component."""
    groups = [{i} for i in range(len(rows))]
    for a, b in find_similar_pairs([text for _, text in rows], percent, width):
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    member_ids = [
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    ]
    return [
        (doc_id, len(shingles(text, width)), min(ids, default=None))
        for (doc_id, text), ids in zip(rows, member_ids)
    ]


def remove_repeated_spans(
    texts: list[str | None], min_bytes: int = 200
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated spans of at least `min_bytes` and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def compute_word_targets(
    sizes: dict, weights: dict, share: float = 1, max_epochs: int = 3
) -> dict:
    """Allocate the word budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    targets = {}
    while uncapped := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        remaining = Fraction(share) * sum(sizes.values()) - sum(targets.values())
        quotas = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if quotas[source] > max_epochs * sizes[source]
        }
        targets |= capped or quotas
    return {source: float(targets.get(source, 0)) for source in sizes}


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assign_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])
