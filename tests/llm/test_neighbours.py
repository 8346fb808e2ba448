import logging
import math
from itertools import product

import numpy as np

from reelmill.llm.curves import hilbert_keys
from reelmill.llm.neighbours import nearest_neighbours
from reelmill.llm.queries import embedding_neighbours, read_corpus
from tests.llm.corpora import table
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(rows: list[tuple], k: int = 20) -> list[tuple]:
    """Return the exact top-k neighbours by inner product for each row whose id is a multiple of 20."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        neighbours += [
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def recall(neighbours_df, rows: list[tuple]) -> float:
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in find_exact_neighbours(rows)
    }
    return len(
        ground_truth
        & {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in to_sorted_rows(neighbours_df)
        }
    ) / len(ground_truth)


def search(spark, rows: list[tuple], **options):
    vectors_df = table(spark, rows, SCHEMA)
    return nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), **options
    )


def test_hilbert_curve_visits_every_cell_in_unit_steps():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    assert (
        recall(
            embedding_neighbours(spark, corpus_dir),
            read_corpus(spark, corpus_dir, "embeddings").collect(),
        )
        >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_only_small_search_windows(
    spark, caplog
):
    caplog.set_level(logging.INFO, "reelmill")
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((100, 48))[rng.integers(100, size=6000)]
    vectors = (centroids + 0.2 * rng.standard_normal((6000, 48))) * rng.uniform(
        0.8, 1.2, (6000, 1)
    )
    rows = list(enumerate(vectors.tolist()))
    assert recall(search(spark, rows), rows) >= 0.9
    _, window_radius, num_vectors = caplog.records[-1].args
    assert window_radius < num_vectors / 50


def test_breaks_ties_by_smaller_id_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (20, [-1.0, 2.0]),
        (40, [0.5, 0.5]),
        *((n, [0.5, 0.5]) for n in range(1, 9)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        *((60 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [9.0, 9.0]),
        valid_rows[0],
        (9, [3.0]),
    ]
    for k in (3, 20):
        assert_same_rows(
            search(spark, valid_rows + edge_case_rows, k=k),
            find_exact_neighbours([*valid_rows, (9, [3.0, 0.0])], k),
        )


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    assert search(spark, []).count() == search(spark, [(0, [1.0])]).count() == 0
