"""Detect and redact credentials, using a trigram index to prefilter the texts to search.

The index is document-partitioned, as in search engines: each task indexes a few megabytes of text at a time,
intersects the posting lists for every rule and runs the rule's regex on the candidates.
Posting lists are therefore co-located with their texts, no trigram is a hot key, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelmill.llm.batches import slice_text_batches
from reelmill.llm.columns import with_text
from reelmill.llm.trigrams import TrigramIndex, trigram_query

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Selects leftmost non-overlapping matches of `pattern` whose secret (`group`) has `least` or more characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


Finding = tuple[SecretRule, re.Match]

BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:(?!\[REDACTED]@)([^\s/@]{4,}+)@", group=1),
)


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [trigram_query(pattern) for pattern in self.patterns]
        self.trigrams = {
            trigram for query in self.queries for trigram in query.trigrams()
        }

    def scan(self, column: pa.Array) -> Iterator[tuple[str | None, list[Finding]]]:
        """Yield each text with its findings, sorted by start offset and then by rule order."""
        for batch in slice_text_batches([pa.record_batch({"text": column})]):
            index, texts = (
                TrigramIndex(batch["text"], self.trigrams),
                batch["text"].to_pylist(),
            )
            results = [[] for _ in texts]
            for rule, pattern, query in zip(self.rules, self.patterns, self.queries):
                for row_idx in index.candidates(query).tolist():
                    matches = pattern.finditer(texts[row_idx] or "")
                    results[row_idx] += [
                        (rule, match)
                        for match in matches
                        if len(match[rule.group]) >= rule.least
                    ]
            yield from zip(
                texts,
                (
                    sorted(findings, key=lambda finding: finding[1].start())
                    for findings in results
                ),
            )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` (in code points) of every match in `text`.

    Matches are sorted by start offset and then by rule, and matches of different rules may overlap. Null and
    empty texts get an empty list. Rows are scanned independently, so duplicates are preserved and empty input
    gives empty output. An existing `secrets` column is overwritten.
    """
    scanner = _Scanner(rules)

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [
            [(rule.kind, *match.span()) for rule, match in findings]
            for _, findings in scanner.scan(texts)
        ]
        return pa.array(spans, _ARROW_SPANS_TYPE)

    return docs.withColumn("secrets", find_spans("text"))


def _redact_text(text: str | None, findings: list[Finding], marker: str) -> str | None:
    if not findings:
        return text
    segments, cursor = [], 0
    for start, end in sorted(match.span(rule.group) for rule, match in findings):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping secrets. Null texts stay null.

    Surrounding syntax, such as the name and quotes of an assignment, is preserved so that code remains well-formed.
    """
    scanner = _Scanner(rules)

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact_text(text, findings, marker)
                for text, findings in scanner.scan(texts)
            ),
            pa.string(),
        )

    return with_text(docs, redact("text"))
