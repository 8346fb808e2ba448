"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Vectors and queries are ordered along each curve by a range-partitioned sort. Each query is scored exactly against
the vectors in a window around its position on every curve, and the top results are merged and reranked.
The window size is calibrated to the target recall by answering a sample of queries with brute force.
It is narrow for clustered vectors, but covers a large part of the table for uniformly distributed ones.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    expr,
    forall,
    lit,
    percentile,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)

from reelmill.llm.batches import positions_in_runs
from reelmill.llm.curves import Curve, project_to_unit_sphere
from reelmill.operators.ordering import top_per_group, with_exclusive_prefix_sums
from reelmill.workspace import create_report_df, stage, stage_with_totals

log = logging.getLogger(__name__)

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CELL_ROWS, _CELL_QUERIES = 4096, 1024
_ROUNDING_TOLERANCE = 1e-12


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample(vectors: DataFrame, num_rows: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(num_rows).toArrow()


def _to_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    embeddings = pa.chunked_array(table["embedding"]).combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _exact_top_k(
    queries: pa.Table, corpus: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return the `k` highest-scoring vectors for each query.

    A matrix product selects candidates, which are rescored in a fixed summation order so scores are deterministic.
    """
    query_matrix = _to_matrix(queries, dimensions)
    corpus_matrix = _to_matrix(corpus, dimensions)
    query_ids = queries["vec_id"].to_numpy()
    corpus_ids = corpus["vec_id"].to_numpy()
    approx_scores = np.where(
        np.equal.outer(query_ids, corpus_ids), -np.inf, query_matrix @ corpus_matrix.T
    )
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(corpus_ids) > k
        else np.full(len(query_ids), -np.inf)
    )
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(corpus_matrix, axis=1).max(initial=0)
    )
    query_idx, corpus_idx = np.nonzero(approx_scores > (threshold - tolerance)[:, None])

    scores = np.zeros(len(query_idx))
    for query_coords, corpus_coords in zip(query_matrix.T, corpus_matrix.T):
        scores += query_coords[query_idx] * corpus_coords[corpus_idx]
    top_k = np.lexsort((corpus_ids[corpus_idx], -scores, query_idx))[
        positions_in_runs(np.bincount(query_idx)) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": corpus_ids[corpus_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scores.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _compute_curve_positions(
    corpus: DataFrame, queries: DataFrame, curves: Sequence[Curve], stats: dict
) -> DataFrame:
    """Count the corpus vectors (`place`) and queries (`turn`) that precede each vector or query on each `curve`."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch, stats["dimensions"])
            radii = np.where(
                np.asarray(batch["is_query"]),
                np.linalg.norm(vectors, axis=1),
                stats["radius"],
            )
            points = project_to_unit_sphere(vectors, radii[:, None])
            ids = batch.drop_columns("embedding")
            for curve_id, curve in enumerate(curves):
                curve_batch = ids.append_column(
                    "curve", pa.array(np.full(len(ids), curve_id))
                )
                yield curve_batch.append_column("key", pa.array(curve.keys(points)))

    combined = corpus.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )
    keyed = combined.mapInArrow(
        compute_curve_keys, "vec_id bigint, is_query boolean, curve bigint, key bigint"
    )
    is_query = col("is_query").cast("bigint")
    cumulative = with_exclusive_prefix_sums(
        keyed,
        ["curve", "key", "vec_id", "is_query"],
        before=1 - is_query,
        turn=is_query,
    )
    return cumulative.selectExpr(
        "vec_id",
        "is_query",
        "curve",
        f"before - curve * {stats['rows']} AS place",
        "turn",
    )


def _estimate_search_radius(
    corpus: DataFrame,
    sample_queries: pa.Table,
    positions: DataFrame,
    dimensions: int,
    k: int,
    recall: float,
) -> int:
    """Return the radius that covers a `recall` fraction of the sample's true neighbours, each on its best curve."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(sample_queries, batch, dimensions, k).to_batches()

    # Safe to broadcast: at most k neighbours per sampled query, then one row per neighbour and curve.
    ground_truth = broadcast(
        _rank_top_k(corpus.mapInArrow(brute_force_search, _SCORES_SCHEMA), k)
    )
    neighbour_positions = broadcast(
        positions.filter("NOT is_query").join(ground_truth, "vec_id")
    )
    query_positions = positions.filter("is_query").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    pairs = query_positions.join(neighbour_positions, ["query_id", "curve"]).groupBy(
        "query_id", "vec_id"
    )
    min_distances = pairs.agg(expr("min(abs(place - origin)) AS gap"))
    return math.ceil(
        min_distances.agg(zeroifnull(percentile("gap", recall))).first()[0]
    )


def _search(
    corpus: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    stats: dict,
    search_radius: int,
    k: int,
) -> DataFrame:
    """Split each curve into cells and search those within each query's radius, replicating hot cells to avoid skew."""
    cell_size = min(math.ceil(search_radius / 2), _CELL_ROWS)
    max_position = stats["rows"] - 1
    cell_range = f"sequence(greatest(place - {search_radius}, 0) DIV {cell_size}, least(place + {search_radius}, {max_position}) DIV {cell_size})"
    query_cells = positions.filter("is_query").selectExpr(
        "vec_id",
        "curve",
        f"explode({cell_range}) AS cell",
        f"turn DIV {_CELL_QUERIES} AS copy",
    )
    group_keys = ["curve", "cell", "copy"]
    corpus_cells = positions.filter("NOT is_query").selectExpr(
        "vec_id", "curve", f"place DIV {cell_size} AS cell"
    )
    candidates = corpus_cells.join(
        query_cells.select(group_keys).distinct(), ["curve", "cell"]
    ).join(corpus, "vec_id")
    query_vectors = query_cells.join(queries, "vec_id")
    # Both sides derive from `positions`, so re-alias the columns to avoid ambiguous references.
    cogrouped = (
        query_vectors.toDF(*query_vectors.columns)
        .groupBy(group_keys)
        .cogroup(candidates.toDF(*candidates.columns).groupBy(group_keys))
    )
    return cogrouped.applyInArrow(
        lambda query_table, candidate_table: _exact_top_k(
            query_table, candidate_table, stats["dimensions"], k
        ),
        _SCORES_SCHEMA,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    num_curves: int = 8,
    fit_sample_size: int = 2000,
    query_sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    The curves are fitted on at most `fit_sample_size` vectors, and the search radius is calibrated on at most
    `query_sample_size` queries.

    Vectors that are null, all zero, contain non-finite values or have a null id are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. Empty input gives an empty result, and
    other columns are ignored.
    """
    # Identical vectors tie, so only their k + 1 smallest ids can appear in a result.
    eligible = top_per_group(
        _clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1
    ).drop("place")
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    corpus, stats = stage_with_totals(
        eligible, dimensions=F.max(size("embedding")), radius=F.max(norm)
    )
    queries, query_stats = stage_with_totals(
        _clean_vectors(queries), dimensions=F.max(size("embedding"))
    )
    if not stats["rows"] or not query_stats["rows"]:
        return create_report_df(vectors.sparkSession, [], _RESULT_SCHEMA)
    dimensions = stats["dimensions"] = max(
        stats["dimensions"], query_stats["dimensions"]
    )

    sample = project_to_unit_sphere(
        _to_matrix(_sample(corpus, fit_sample_size), dimensions), stats["radius"]
    )
    rng = np.random.default_rng(seed)
    positions = stage(
        _compute_curve_positions(
            corpus, queries, [Curve.fit(sample, rng) for _ in range(num_curves)], stats
        )
    )
    search_radius = max(
        _estimate_search_radius(
            corpus,
            _sample(queries, query_sample_size),
            positions,
            dimensions,
            k,
            recall,
        ),
        2 * k + 2,
    )
    log.info(
        "a recall of %.2f needs %d of %d rows either side on each curve",
        recall,
        search_radius,
        stats["rows"],
    )
    return _rank_top_k(_search(corpus, queries, positions, stats, search_radius, k), k)
