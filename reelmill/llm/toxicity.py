"""Score documents for toxicity with a weighted lexicon, and learn that lexicon from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, expr, log, xxhash64

from reelmill.llm.batches import slice_text_batches
from reelmill.llm.lexicon import PRIOR, STEM_WILDCARD, TextNormalizer, Lexicon
from reelmill.workspace import stage_with_totals

# Common English abuse. One strong term flags a short text; mild terms have benign senses and need additional matches.
STRONG_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "scum",
)
MILD_TERMS = (
    "clown",
    "disgusting",
    "dumb",
    "jerk",
    "loser",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)

# Allowlist of phrases in which these terms are benign.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(STRONG_TERMS, 4.0) | dict.fromkeys(MILD_TERMS, 2.5), EXCEPTIONS
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_LEAST_STEM_FORMS = 4
_LEAST_TOXIC_DOCUMENTS, _LEAST_ODDS_RATIO = 2, 5
_FIT_STEPS = 150
_FIT_RATE = 0.2
_PENALTY = 0.125
_LEAST_WEIGHT = 0.2


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1 and the sorted matching `terms` for each row of `docs`.

    Null and empty texts score 0. Duplicate rows and null ids are preserved, empty input gives empty
    output, and other columns are ignored. No shuffle is needed.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = [lexicon.exposures(text) for text in batch["text"].to_pylist()]
            scores = pa.array(map(lexicon.score, features), pa.float64())
            terms = pa.array(map(sorted, features), pa.list_(pa.string()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "terms": terms}
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        score_batches, "doc_id bigint, score double, terms array<string>"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by hash, returning `doc_id`, `toxic` and normalized `text`."""

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in slice_text_batches(batches):
            normalized = pa.array(
                map(normalizer, batch["text"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("text").append_column("text", normalized)

    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select(col("doc_id").cast("bigint"), "text").join(
        broadcast(sample), "doc_id"
    )
    examples = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return examples.mapInArrow(
        normalize_batches, "doc_id bigint, toxic boolean, text string"
    )


def _candidate_terms(
    examples: DataFrame, toxic_odds: float, max_terms: int
) -> list[str]:
    """Return the words, and stems shared by several words, most strongly associated with the toxic examples."""
    words = examples.selectExpr(
        "toxic", "explode(array_distinct(split(text, ' '))) AS word"
    ).filter("word <> ''")
    counts = words.groupBy("word").agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
    )
    stems = [
        f"if(length(word) >= {n}, left(word, {n}) || '{STEM_WILDCARD}', NULL)"
        for n in _STEM_LENGTHS
    ]
    terms = counts.selectExpr(
        f"explode(array(word, {', '.join(stems)})) AS term", "bad", "good"
    ).dropna()
    totals = terms.groupBy("term").agg(
        *map(expr, ["sum(bad) bad", "sum(good) good", "count_if(bad > 0) forms"])
    )
    totals = totals.filter(
        ~col("term").endswith(STEM_WILDCARD) | (col("forms") >= _LEAST_STEM_FORMS)
    )
    odds_ratio = col("bad") / (col("good") + 0.25) / toxic_odds
    candidates = totals.filter(
        (col("bad") >= _LEAST_TOXIC_DOCUMENTS) & (odds_ratio >= _LEAST_ODDS_RATIO)
    )
    return [
        row.term
        for row in candidates.orderBy(-col("bad") * log(odds_ratio), "term").take(
            max_terms
        )
    ]


def _extract_term_features(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = pa.array(
                map(lexicon.exposures, batch["text"].to_pylist()),
                pa.map_(pa.string(), pa.float64()),
            )
            yield batch.drop_columns("text").append_column("found", features)

    features = examples.mapInArrow(
        extract_features, "doc_id bigint, toxic boolean, found map<string, double>"
    )
    return features.select(
        "doc_id", "toxic", explode("found").alias("term", "exposure")
    )


def _fit_weights(
    features: DataFrame, min_weights: dict[str, float]
) -> dict[str, float]:
    """Fit a logistic regression with positive weights, using multiplicative updates and L1 and L2 regularization.

    Terms that co-occur in a toxic example compete for weight. A rare word that appears in one by chance,
    however often that example is duplicated, is outweighed by terms that also explain other examples.
    """
    table = features.toArrow().sort_by([("doc_id", "ascending"), ("term", "ascending")])
    term_idx = pc.index_in(table["term"], pa.array(min_weights, pa.string())).to_numpy()
    _, example_idx = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
    values = table["exposure"].to_numpy()
    toxic = table["toxic"].to_numpy()
    lower_bounds = np.array([*min_weights.values()])

    weights = np.maximum(lower_bounds, 1.0)
    for _ in range(_FIT_STEPS):
        scores = (
            1
            / (
                1
                + np.exp(-PRIOR - np.bincount(example_idx, weights[term_idx] * values))
            )
        )[example_idx]
        toxic_error = np.bincount(
            term_idx, values * toxic * (1 - scores), len(min_weights)
        )
        benign_error = np.bincount(term_idx, values * ~toxic * scores, len(min_weights))
        update_ratio = toxic_error / (benign_error + _PENALTY * (1 + weights))
        weights = np.maximum(
            weights * np.clip(update_ratio, 0.25, 4) ** _FIT_RATE, lower_bounds
        )
    return {
        term: round(weight, 4)
        for term, weight in zip(min_weights, weights.tolist())
        if weight >= _LEAST_WEIGHT
    }


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight the `seed` lexicon using `labels` (`doc_id`, `toxic` 0 or 1). Seed weights never decrease.

    Uses up to `max_examples` labelled documents and tries up to `max_terms` new terms. Labels containing a null
    are ignored, and an id with conflicting labels counts as toxic. Returns `seed` if either class has no examples.
    """
    examples, totals = stage_with_totals(
        _sample_examples(docs, labels, max_examples), toxic=count_if("toxic")
    )
    if not 0 < totals["toxic"] < totals["rows"]:
        return seed
    candidates = _candidate_terms(
        examples, totals["toxic"] / (totals["rows"] - totals["toxic"]), max_terms
    )
    min_weights = dict.fromkeys(candidates, 0.0) | dict(seed.weights)
    weights = _fit_weights(
        _extract_term_features(
            examples, Lexicon(min_weights, seed.exceptions, seed.pivot_words)
        ),
        min_weights,
    )
    return Lexicon(dict(seed.weights) | weights, seed.exceptions, seed.pivot_words)
