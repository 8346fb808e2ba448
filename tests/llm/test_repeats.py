import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.batches import concat_bytes
from reelmill.llm.queries import read_corpus, repeated_passages
from reelmill.llm.repeats import remove_repeats
from reelmill.llm.suffixes import find_anchors, multikey_quicksort
from tests.llm import brute_force
from tests.llm.corpora import mutate_text, make_edge_case_rows, prose, table
from tests.support import assert_same_rows, settings


def assert_matches_brute_force(spark, rows, min_length: int, bucket_rows: int) -> None:
    results = brute_force.remove_repeated_spans([text for _, text in rows], min_length)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            spans,
            deduplicated,
            deduplicated.decode(errors="replace"),
        )
        for (doc_id, text), (spans, deduplicated) in zip(rows, results)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            remove_repeats(table(spark, rows), min_length, bucket_rows), expected
        )


def test_multikey_quicksort_sorts_lexicographically():
    keys = np.random.default_rng(0).integers(3, size=(2000, 9)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    "text",
    [prose(1, 30_000), "a" * 200_000, "again " * 40_000],
    ids=["prose", "letter", "word"],
)
def test_suffix_index_is_sparse_even_for_periodic_text(text):
    num_anchors = sum(
        len(chunk["place"])
        for chunk in find_anchors(*concat_bytes(pa.array([text])), 200, 144)
    )
    assert num_anchors < len(text) / 50


@pytest.mark.parametrize("bucket_rows", [7, 30_000])
def test_removes_exactly_the_repeated_bytes(spark, bucket_rows):
    passage = prose(1, 90).replace("é", "e")
    line = prose(2, 22)
    texts = [
        *(f"{prose(seed, 30)} {passage} {prose(-seed, 9)}" for seed in range(10, 50)),
        *(
            f"{prose(seed % 9, 20)}\n{line}\n{prose(seed % 31, 20)}{seed}"
            for seed in range(60, 120)
        ),
        *(mutate_text(prose(3, 400), seed, 6) for seed in range(20)),
        *(
            f"{delimiter}{prose(size, 60).replace('é', 'e')[:size]}{delimiter}"
            for size in (199, 200, 201)
            for delimiter in "<>"
        ),
        *(
            prose(4, 60).replace("é", "e")[part]
            for part in (slice(150), slice(150, 300), slice(300))
        ),
        *(
            "z" * 200,
            "y" * 201,
            f"x{'no ' * 500}!",
            f"{prose(5, 50)} twice {prose(5, 50)}",
        ),
        *(f"{delimiter}{prose(6, 50)}{delimiter}" for delimiter in "éè"),
    ]
    assert_matches_brute_force(
        spark, [*make_edge_case_rows(), *enumerate(texts)], 200, bucket_rows
    )


def test_finds_repeats_in_random_text_across_small_bucket_boundaries(spark):
    rng = random.Random(0)
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices("aab", k=rng.randrange(80)))) for n in range(150)],
        17,
        5,
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_sample_corpus_digests_match_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    docs = read_corpus(spark, corpus_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            docs, brute_force.remove_repeated_spans([text for _, text in docs])
        )
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)
