"""Graph algorithms built from joins and aggregations. A node's neighbours are never collected into one row."""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelmill.operators.joins import SizedTable, RepeatedLookup, join_lookup, measure
from reelmill.operators.partitioning import estimate_num_partitions
from reelmill.workspace import checkpoint, stage_with_totals

_STEPS_PER_CHECKPOINT = 5


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    ordered = pairs.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.distinct()


def _leaders(edges: DataFrame, level: int) -> DataFrame:
    """Choose each node's leader: the minimum of itself and its neighbours, in an order randomized between levels.

    On odd levels a node of degree 1 chooses its neighbour regardless of the order, which contracts a star
    in one step. Doing so on every level would make the endpoints of an isolated edge swap labels forever.
    """
    candidates = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (node, leader)"
    )
    leader_expr = (
        f"min(struct(xxhash64(leader, {level}), leader)).leader"
        if level
        else "min(leader)"
    )
    if level % 2:
        leader_expr = f"if(count(*) = 2, max(leader) FILTER (WHERE leader <> node), {leader_expr})"
    return candidates.groupBy("node").agg(expr(leader_expr).alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: SizedTable) -> DataFrame:
    joined = join_lookup(
        df, leaders.with_table(leaders.table.toDF(column, "_new")), column, "left"
    )
    return joined.selectExpr(
        *(
            f"coalesce(_new, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges between `node` and `other`.

    Returns `node`, `component` (the component's smallest node) and `size`. Self-loops and edges with
    a null endpoint are ignored. Every node is contracted into a leader among its neighbours until no
    edges remain. With randomly chosen leaders, even a long path needs only logarithmically many levels
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = checkpoint(_to_undirected_edges(pairs))
    levels = []
    for level in count():
        leaders = measure(_leaders(edges, level))
        levels.append(leaders)
        # A checkpoint would retain the joins' size estimate, whose number of digits triples with each level.
        edges, stats = stage_with_totals(
            _to_undirected_edges(
                _relabel(_relabel(edges, "node", leaders), "other", leaders)
            )
        )
        if not stats["rows"]:
            break
    resolved = levels.pop()
    for leaders in reversed(levels):
        resolved = leaders.with_table(_relabel(leaders.table, "leader", resolved))
    roots = checkpoint(resolved.table)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(roots, components, "leader").drop("leader")


def bipartite_rank(
    edges: DataFrame, node_col: str, other_col: str, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return the degree (`links`) and PageRank `score` of each `node_col` node after exactly `steps` iterations.

    Scores start at 1, and `edges` must not contain duplicates. Each side's scores depend only on the
    other side's previous scores, so only one side is computed per iteration. The size of each side's
    first scores determines whether later ones are broadcast or shuffled to the bucketed edges.
    """
    edges, stats = stage_with_totals(edges.select(node_col, other_col))
    edges_by_side = {
        side: RepeatedLookup(
            edges, side, steps, estimate_num_partitions(edges, stats["rows"])
        )
        for side in (node_col, other_col)
    }
    sides = [
        node_col if (steps - step) % 2 == 0 else other_col for step in range(steps + 1)
    ]
    scores = edges.groupBy(sides[0]).agg(
        F.count("*").alias("links"), lit(1.0).alias("score")
    )
    aggs = [
        F.count("*").alias("links"),
        ((1 - damping) + damping * F.sum("share")).alias("score"),
    ]
    first_scores: dict[str, SizedTable] = {}
    for step, (source, target) in enumerate(pairwise(sides)):
        if source not in first_scores:
            first_scores[source] = measure(scores)
            scores = first_scores[source].table
        elif step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        contributions = first_scores[source].with_table(
            scores.selectExpr(source, "links", "score / links AS share")
        )
        scores = (
            edges_by_side[source]
            .join(contributions, "links")
            .groupBy(target)
            .agg(*aggs)
        )
    return scores
