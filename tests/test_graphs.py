"""Tests for broadcast behavior across bipartite ranking iterations."""

from reelmill.operators import joins
from reelmill.operators.graphs import bipartite_rank
from tests.support import assert_same_rows, get_executed_plan


def test_scores_are_broadcast_only_if_total_size_across_iterations_fits_limit(
    spark, monkeypatch
):
    edges_df = spark.range(60).selectExpr(
        "string(id % 19) AS person", "id DIV 3 AS film"
    )
    broadcast_df = bipartite_rank(edges_df, "person", "film", steps=4)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2000)
    bucketed_df = bipartite_rank(edges_df, "person", "film", steps=4)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(bucketed_df)
    assert_same_rows(bucketed_df, broadcast_df)
