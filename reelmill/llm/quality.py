"""Rule-based quality filtering: compute metrics once per text and record rule failures in a bitmask.

Policies and ablations are evaluated on the bitmask, so stored metrics show what a policy would keep without
rescanning the texts. The metrics are a single projection of built-in functions, with no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_and,
    bit_count,
    bit_or,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelmill.functions.expressions import let
from reelmill.llm.columns import (
    NOT_SPACE,
    indexes,
    shingle_hashes,
    text_or_empty,
    expand_struct,
    words,
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule. `fails` is a SQL predicate on the metrics. Never reuse a `bit`: stored bitmasks depend on it."""

    bit: int
    name: str
    fails: str


TOO_SHORT = Rule(0, "too_short", "n_words < 10")
REPEATED_WORDS = Rule(1, "repeated_words", "100 * n_repeat_words > 20 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 25 * n_words")
REPEATED_LINES = Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
CAPITALS = Rule(4, "capitals", "100 * n_capitals > 50 * n_letters")
FEW_LETTERS = Rule(5, "few_letters", "100 * n_letters < 60 * word_chars")
SHORT_WORDS = Rule(6, "short_words", "word_chars < 2 * n_words")
LONG_WORDS = Rule(7, "long_words", "word_chars > 15 * n_words")
UNFINISHED_LINES = Rule(8, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines")

RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    SYMBOLS,
    REPEATED_LINES,
    CAPITALS,
    FEW_LETTERS,
    SHORT_WORDS,
    LONG_WORDS,
    UNFINISHED_LINES,
)


def mask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` of the `suspicious` rules."""

    version: str
    fatal: tuple[Rule, ...]
    suspicious: tuple[Rule, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        suspicious_count = bit_count(failures.bitwiseAND(mask(self.suspicious)))
        return (failures.bitwiseAND(mask(self.fatal)) == 0) & (
            suspicious_count <= self.tolerated
        )


BASE = Policy("base-1", (TOO_SHORT, REPEATED_WORDS))
STANDARD = Policy(
    "standard-1",
    fatal=(*BASE.fatal, SYMBOLS, CAPITALS),
    suspicious=(REPEATED_LINES, FEW_LETTERS, SHORT_WORDS, LONG_WORDS, UNFINISHED_LINES),
)
STRICT = Policy("strict-1", RULES)
POLICIES = (BASE, STANDARD, STRICT)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows with duplicate hashes. Sorting keeps this O(n log n) on long texts."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        arrays_zip(windows.alias("hash"), indexes(size(windows)).alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sorted_windows, find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _compute_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics_struct(
        tokens: Column, lines: Column, word_chars: Column
    ) -> Column:
        last_chars = transform(
            lines, lambda line: right(btrim(line, lit(" \t\r")), lit(1))
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                shingle_hashes(tokens, REPEAT_WINDOW), _count_repeated_words
            ),
            "n_lines": size(lines),
            "n_finished_lines": size(
                F.filter(last_chars, lambda char: char.isin(*".!?\"'”»。！？"))
            ),
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_from_tokens(tokens: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(NOT_SPACE)
        )
        char_count = length(concat_ws("", tokens))
        return let(
            non_blank_lines,
            lambda lines: let(
                char_count,
                lambda word_chars: build_metrics_struct(tokens, lines, word_chars),
            ),
        )

    return let(words(text), compute_from_tokens)


def with_quality_metrics(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add quality metrics for `text` and a `failures` bitmask of the rules it fails.

    Rows are evaluated independently, so duplicates are preserved and empty input stays empty. Null text is treated
    as empty: all metrics are zero and it fails `too_short`. Existing columns with the same names are overwritten.
    """
    bits = [when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules]
    failures = reduce(operator.add, bits, lit(0).cast("bigint"))
    return expand_struct(docs, _compute_metrics(text_or_empty())).withColumn(
        "failures", failures
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a `kept` flag for rows that pass the policy, and a `policy` column with its version."""
    return metrics.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    metrics = with_quality_metrics(
        docs.select(struct("*").alias("row"), "text"),
        (*policy.fatal, *policy.suspicious),
    )
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy that uses it.

    Each row counts the documents that pass the `policy` (`keeps`), those that fail the `rule` (`failing`), and the
    documents and words recovered by removing the rule (`regained`, `regained_words`). `always_with` and `ever_with`
    are bitmasks of the other rules that fail together with it always or at least once. The metrics are
    pre-aggregated to one row per distinct failure bitmask.
    """
    failures, bit = col("failures"), col("bit")
    counts_by_mask = metrics.groupBy(failures).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(mask([rule])).cast("bigint").alias("bit"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~mask([rule]))).alias("kept_without"),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.suspicious)
    ]
    fails_rule = failures.bitwiseAND(bit) != 0
    is_recovered = col("kept_without") & ~col("kept")
    other_failures = when(fails_rule, failures.bitwiseXOR(bit))

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        counts_by_mask.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", col("kept")).alias("keeps"),
            sum_if("documents", fails_rule).alias("failing"),
            sum_if("documents", is_recovered).alias("regained"),
            sum_if("words", is_recovered).alias("regained_words"),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("ever_with"),
        )
    )
