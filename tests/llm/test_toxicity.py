"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import pytest
from pyspark.sql.functions import col

from reelmill.llm.lexicon import TextNormalizer
from reelmill.llm.queries import TOXICITY_THRESHOLD, read_corpus, toxicity_scores
from reelmill.llm.toxicity import ENGLISH_LEXICON, learn_lexicon, score_toxicity
from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.support import assert_same_rows, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score(text: str | None) -> float:
    return ENGLISH_LEXICON.score(ENGLISH_LEXICON.exposures(text))


@pytest.mark.parametrize(
    "text",
    [
        "You IDIOTS!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "id!ot$$$",
        "$tup1d 1oser",
    ],
)
def test_detects_obfuscated_terms(text):
    assert score(text) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [None, "", "an oxymoron", "pond scum, Soap  Scum; idiot-proof", "a clown came"],
)
def test_benign_texts_and_allowlisted_phrases_are_not_flagged(text):
    assert score(text) < TOXICITY_THRESHOLD


def test_greek_homoglyph_mapping_is_case_sensitive():
    assert TextNormalizer()("ΜΟRΟΝ ΤRΑSΗ ΖΑΝΥ νηυ") == " moron trash zany vnu "


def test_numbers_are_preserved_and_allowlist_applies_only_to_matched_span():
    assert TextNormalizer()("  Room 101,\tcosts $5!  ") == " room 101 costs 5 "
    assert list(ENGLISH_LEXICON.exposures("pond scum scum")) == ["scum"]


def test_same_terms_score_lower_in_longer_text():
    assert (
        score(f"idiot {prose(1, 20)}")
        > TOXICITY_THRESHOLD
        > score(f"idiot {prose(1, 5000)}")
        > score("")
    )


def test_scores_edge_case_rows_and_long_text_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, prose(1, 30_000) + " stupid idiot scum moron" * 50),
    ]
    expected = [
        (doc_id, score(text), sorted(ENGLISH_LEXICON.exposures(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(score_toxicity(table(spark, rows)), expected)
    assert [
        doc_id for doc_id, doc_score, _ in expected if doc_score >= TOXICITY_THRESHOLD
    ] == [1]
    assert (
        learn_lexicon(table(spark, []), table(spark, [], LABELS_SCHEMA))
        is ENGLISH_LEXICON
    )
    assert score_toxicity(table(spark, [])).count() == 0


def test_learns_new_terms_from_labels(spark):
    insults = ["zork", "plugh", "xyzzy", "quux"]
    texts = [
        prose(n, 40) + (f" {insults[n % 4]} {insults[n % 3 - 3]}" if n % 5 == 0 else "")
        for n in range(500)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (None, 1),
        (901, None),
        (-3, 0),
    ]
    docs_df = table(spark, [*enumerate(texts), *make_edge_case_rows()])
    scores_df = score_toxicity(
        docs_df, learn_lexicon(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    flagged_df = scores_df.filter(col("score") >= TOXICITY_THRESHOLD).select("doc_id")
    assert to_sorted_rows(flagged_df) == [(n,) for n in range(0, 500, 5)]


def test_held_out_precision_and_recall_are_high_without_label_leakage(
    spark, data_root, tmp_path
):
    corpus_dir = str(data_root / "sf0.1")
    scores = toxicity_scores(spark, corpus_dir).collect()
    labels = dict(read_corpus(spark, corpus_dir, "labels").drop("quality").collect())
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.95
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    )

    held_out_ids = {row.doc_id for row in scores if row.held_out}
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
