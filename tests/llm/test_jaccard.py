import random

import numpy as np
import pytest

from reelmill.llm.jaccard import drop_near_duplicates, jaccard_join
from reelmill.llm.prefixes import MAX_REQUIRED_MATCHES, choose_prefix
from reelmill.llm.queries import near_duplicate_groups
from reelmill.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_matches_statement,
    mutate_text,
    make_edge_case_rows,
    prose,
    table,
)
from tests.support import assert_same_rows, to_sorted_rows, settings

WORDS = prose(0, 600).split()
TEXTS = [
    *(mutate_text(prose(1, 150), seed, seed % 8) for seed in range(120)),
    *(" ".join(WORDS[start : start + 100]) for start in range(0, 400, 12)),
    *(f"{prose(2, 60)} {prose(seed, seed % 25)}" for seed in range(100, 160)),
    # Boundary cases: 12 of 16 shared shingles meets the 75% threshold, 14 of 19 does not.
    *(
        " ".join(prose(seed, 30).split()[:num_words])
        for seed, num_words in [(3, 16), (3, 20), (4, 18), (4, 23)]
    ),
    *("É é", "é é", "one two three four", "one two three four five"),
]


@pytest.fixture(scope="module")
def join(spark):
    return jaccard_join(
        table(spark, [*enumerate(TEXTS), *make_edge_case_rows()]), block_sets=8
    )


def test_prefix_extends_only_over_rare_tokens():
    assert choose_prefix(np.full(100, 2), 100, 75) == (
        25 + MAX_REQUIRED_MATCHES,
        MAX_REQUIRED_MATCHES,
    )
    assert choose_prefix(np.repeat([2, 10_000], [28, 72]), 100, 75) == (28, 3)


def test_components_match_brute_force(join):
    assert_same_rows(
        join.components(),
        brute_force.components([*enumerate(TEXTS), *make_edge_case_rows()]),
    )


def test_pairs_and_membership_cover_all_similar_pairs(join):
    representative_by_id = dict(join.membership().collect())
    expected = {
        tuple(sorted(map(representative_by_id.get, pair)))
        for pair in brute_force.find_similar_pairs(TEXTS)
    }
    assert [row[:2] for row in to_sorted_rows(join.pairs())] == sorted(
        (a, b) for a, b in expected if a != b
    )


def test_dense_random_overlaps_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(WORDS[:60], range(1, 61), k=rng.randint(1, 14))))
        for doc_id in range(400)
    ]
    actual = jaccard_join(
        table(spark, rows), percent=45, width=1, block_sets=4
    ).components()
    assert_same_rows(actual, brute_force.components(rows, percent=45, width=1))


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    rows = make_edge_case_rows()
    duplicates = {(None, prose(902, 60)), (905, "aB\n\nCd")}
    expected = [row for row in dict.fromkeys(rows) if row not in duplicates]
    assert_same_rows(drop_near_duplicates(table(spark, rows)), table(spark, expected))


def test_drop_near_duplicates_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    schema = "doc_id bigint, text string, source string"
    expected = [
        (1, prose(1, 90), "a"),
        (None, prose(2, 90), None),
        (3, prose(3, 90), "a"),
        (4, "", "a"),
        (4, "", "a"),
    ]
    duplicates = [
        (1, prose(1, 90), "b"),
        expected[0],
        expected[1],
        *[(5, mutate_text(prose(3, 90), 0, 1), "a")] * 2,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            drop_near_duplicates(table(spark, duplicates + expected, schema)),
            table(spark, expected, schema),
        )


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    assert_matches_statement(near_duplicate_groups, spark, sample_dir)
