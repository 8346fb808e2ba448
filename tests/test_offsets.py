"""Tests for shuffle behavior when iteratively fitting film and user offsets (bias terms)."""

import re

from reelmill.operators import joins
from reelmill.plans.models import ratings
from reelmill.workspace import stage
from tests.support import get_executed_plan


def test_fit_offsets_iterations_do_not_shuffle_votes_or_users(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ratings,
        "measure",
        lambda df: plans.append(get_executed_plan(df)) or joins.measure(df),
    )
    votes_df = stage(
        spark.range(900).selectExpr(
            "id DIV 9 AS user_id", "id % 31 AS movie_id", "id % 5 + 1D AS rating"
        )
    )
    ratings.fit_offsets(votes_df, 3.0, sweeps=3, film_damping=25, user_damping=10)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", "".join(plans)),
    )
    assert shuffle_keys == ["movie_id", "block"] * 2 and "Broadcast" not in "".join(
        plans
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
