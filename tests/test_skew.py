"""Tests that force the code paths for large or skewed data on small inputs and compare with reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from reelmill.operators import joins, ordering
from reelmill.operators.graphs import connected_components
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(joins, "SALT_ROWS", 50)
    with settings(spark, SKEW_JOIN_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key", "id", "xxhash64(id) AS noise"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    joined_df = joins.join_lookup(skewed, skewed.groupBy("key").count(), "key", "left")
    plan = get_executed_plan(
        joined_df.groupBy("key").agg(F.max("noise"), F.max("count"))
    )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_repeated_lookup_does_not_reshuffle_fact_table(skewed):
    facts = joins.RepeatedLookup(skewed, "key")
    joined_df = facts.join(joins.measure(skewed.groupBy("key").count()), "count")
    plan = get_executed_plan(joined_df)
    assert (
        plan.count("Exchange ") == 1
        and "Bucketed: true" in plan
        and "noise" not in plan.partition("Exchange ")[2]
    )
    partition_sizes = [
        size
        for _, size in to_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_lookup_is_broadcast_only_if_measured_size_fits_limit(spark, skewed):
    def get_join_plan(text_bytes: int) -> str:
        lookup = joins.measure(
            spark.range(1).selectExpr("id AS key", f"repeat('x', {text_bytes}) AS text")
        )
        return get_executed_plan(joins.join_lookup(skewed, lookup, "key"))

    assert "Exchange hashpartitioning" not in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(100)


def test_lookup_size_includes_nested_struct_fields(spark):
    def get_lookup_size(text_expr: str) -> int:
        return joins.measure(
            spark.range(2).selectExpr(
                f"struct(id, struct({text_expr} AS `a.b`) AS inner) AS key"
            )
        ).size

    assert get_lookup_size("repeat('é', 100)") - get_lookup_size("string(NULL)") == 400


def test_duplicate_rows_are_spread_across_partitions_and_indexed_without_gaps(skewed):
    keys_df = skewed.select("key")
    sizes_df = (
        ordering.sort_into_slices(keys_df, ["key"]).groupBy(ordering.SLICE).count()
    )
    assert max(size for _, size in to_sorted_rows(sizes_df)) < 5_000
    assert to_sorted_rows(ordering.with_row_index(keys_df, ["key"])) == [
        (index, key) for index, (key,) in enumerate(to_sorted_rows(keys_df))
    ]


def test_running_aggregates_span_partition_boundaries(skewed):
    sorted_df = ordering.sort_into_slices(skewed, ["key", "id"]).filter(
        "id % 3 > 0 AND id NOT BETWEEN 3000 AND 14000"
    )
    noise = col("noise")
    actual_df = ordering.with_running_aggregates(
        sorted_df,
        ["key"],
        total=ordering.Running(F.sum, col("id")),
        best=ordering.Running(F.max, noise),
        least_ahead=ordering.Running(F.min, noise, ahead=True),
    )
    preceding, following = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in ("id", desc("id"))
    )
    expected_df = sorted_df.select(
        "id",
        zeroifnull(F.sum("id").over(preceding)),
        F.max(noise).over(preceding),
        F.min(noise).over(following),
    )
    assert_same_rows(
        actual_df.select("id", "total", "best", "least_ahead"), expected_df
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        ordering.top_per_group(skewed, ["key"], ["noise"], 1000)
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain_edges = [(f"c{index:04}", f"c{index + 1:04}") for index in range(3000)]
    star_edges = [(f"s{index:04}", "s_hub") for index in range(300)]
    degenerate_edges = [
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("x", None),
        ("lone", "lone"),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (
            {endpoint for edge in edges for endpoint in edge}
            for edges in (chain_edges, star_edges, degenerate_edges[:3])
        )
        for node in nodes
    ]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges + degenerate_edges, "node string, other string"
    )
    assert_same_rows(connected_components(edges_df), expected)
