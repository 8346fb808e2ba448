"""Filter URLs by host and path rules, falling back to the likelihood ratio of two character language models.

The URLs that the rules allow and those they block each train a variable-order Markov model, with Witten-Bell
smoothing to weight longer contexts according to their counts. A URL's score is the difference between its
two per-character log-likelihoods. Labelled URLs held out from training calibrate that score into a
probability. Counting, smoothing and scoring run as aggregations and joins over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    tanh,
    var_pop,
    when,
    xxhash64,
)

from reelmill.llm.columns import ascii_lower, indexes
from reelmill.operators.joins import join_lookup
from reelmill.workspace import stage

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Control characters that pad a URL, so that the models learn how URLs begin and end.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, the URL (`address`), its `host` and `path`, and any matching `rule` and its verdict (`label`).

    The longest matching rule takes precedence, with ties broken by rule order.
    """
    url_pattern = "://([^/?#]*)([^?#]*)"
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    parsed = pages.select(
        "page_id",
        url.alias("address"),
        ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_field(field: str) -> Column:
        cases = [
            when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        ]
        return coalesce(*cases, lit(None).cast("string"))

    return parsed.withColumns(
        {
            "rule": get_matching_rule_field("name"),
            "label": get_matching_rule_field("verdict"),
        }
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Return one n-gram per character and one for the end marker, each including the preceding `order` characters."""
    padded = concat(lit(_START * order), url, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _join_exploded(exploded: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join with a sort-merge hint, as Catalyst estimates `exploded` at its pre-explode size and would broadcast it."""
    return join_lookup(exploded.hint("merge"), lookup, join_key)


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Return the log-likelihood ratio (block model over allow model) of the last character of each `gram`.

    `counts` must contain every n-gram to be scored, with its training count for each verdict.
    """
    suffixes = counts.select("*", explode(indexes(lit(order + 1))).alias("depth"))
    suffixes = suffixes.withColumn("suffix", right("gram", col("depth") + 1))
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", left("suffix", length("suffix") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    )
    model = suffix_counts.join(context_counts, "context").drop("context")
    levels = _join_exploded(suffixes.select("gram", "depth", "suffix"), model, "suffix")
    level = struct("depth", *model.drop("suffix").columns)
    ngram_levels = levels.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )

    def log_prob(verdict: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            num_types = level[f"{verdict}_kinds"]
            return when(
                total > 0, (level[verdict] + num_types * backoff) / (total + num_types)
            ).otherwise(backoff)

        return log(aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate))

    # Decimal sums are order-independent, so verdicts are deterministic across reruns.
    return ngram_levels.select(
        "gram", (log_prob(BLOCK) - log_prob(ALLOW)).cast("decimal(8,5)").alias("ratio")
    )


def score_addresses(labelled: DataFrame, order: int = 4) -> DataFrame:
    """Return each distinct `address` with its `label`, `held_out` (from training) flag and per-character `log_ratio`.

    `labelled` must have `address` and `label` (a verdict or null). Addresses are deduplicated before counting.
    """
    held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
    distinct = labelled.groupBy("address").agg(F.max("label").alias("label"))
    urls = stage(
        distinct.withColumns(
            {"held_out": held_out, "number": monotonically_increasing_id()}
        )
    )
    ngrams = urls.select(
        "number",
        "label",
        "held_out",
        explode(_char_ngrams(col("address"), order)).alias("gram"),
    )
    train_counts = [
        count_if(~col("held_out") & (col("label") == verdict)).alias(verdict)
        for verdict in VERDICTS
    ]
    ratios = _log_ratios(stage(ngrams.groupBy("gram").agg(*train_counts)), order)
    scores = _join_exploded(ngrams.select("number", "gram"), ratios, "gram").groupBy(
        "number"
    )
    mean = F.sum("ratio").cast("double") / count("*")
    return urls.join(scores.agg(mean.alias("log_ratio")), "number").drop("number")


def _block_probability(scored: DataFrame) -> Column:
    """Calibrate a block probability on held-out scores, assuming two Gaussians with equal priors and a shared variance.

    The result is null if either verdict has no held-out URLs, or if the models do not separate the two classes.
    """
    moments = (
        scored.filter("held_out")
        .groupBy("label")
        .agg(avg("log_ratio"), var_pop("log_ratio"))
        .collect()
    )
    means = {label: mean for label, mean, _ in moments if label}
    if len(means) < len(VERDICTS) or means[BLOCK] <= means[ALLOW]:
        return lit(None).cast("double")
    variance = max(
        sum(class_variance for label, _, class_variance in moments if label) / 2,
        _MIN_VARIANCE,
    )
    threshold = (means[BLOCK] + means[ALLOW]) / 2
    slope = (means[BLOCK] - means[ALLOW]) / variance
    return (
        1 + tanh((col("log_ratio") - round(threshold, 6)) * round(slope / 2, 6))
    ) / 2


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability` for each row of `pages`.

    A matching rule determines the verdict. Otherwise a URL is blocked if its probability is at least
    `block_threshold`, and allowed if the rules label too few URLs to estimate one. A null URL, or one without `://`,
    has an empty host and path, so it matches no rule. Duplicate rows and null ids are preserved, empty input gives
    empty output, and other columns are ignored.
    """
    labelled = apply_rules(pages, rules)
    scored = stage(score_addresses(labelled, order))
    calibrated = scored.select(
        "address", "log_ratio", _block_probability(scored).alias("block_probability")
    )
    verdict = coalesce(
        "label", when(col("block_probability") >= block_threshold, BLOCK), lit(ALLOW)
    )
    return join_lookup(labelled, calibrated, "address").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        "block_probability",
    )
