"""Compare approximate queries, whose columns or values are not fixed, against exact counts."""

from collections import Counter
from reelmill.plans.analytics.audience import (
    approx_distinct_voters,
    approx_most_voted_films,
    estimated_voters,
    most_voted,
)
from reelmill.plans.analytics.budgets import PERCENTILES, compute_money_percentiles
from tests.support import to_sorted_rows, run_sql


def assert_heavy_hitters(rows, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {movie_id: estimate for movie_id, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        movie_id
        for movie_id, vote_count in exact_counts.items()
        if vote_count >= 0.002 * total
    } <= set(estimates)
    for movie_id, estimate in estimates.items():
        assert (
            exact_counts[movie_id] >= 0.001 * total
            and abs(estimate - exact_counts[movie_id]) <= 0.001 * total
        )


def test_distinct_voter_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT movie_id, count(*), count(DISTINCT user_id) FROM (FROM ratings UNION ALL BY NAME FROM rating_feed)
        WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    estimates = to_sorted_rows(approx_distinct_voters(spark, data_dir))
    for estimate, exact in zip(estimates, run_sql(data_dir, exact_sql)[1], strict=True):
        assert estimate[:2] == exact[:2] and abs(estimate[2] - exact[2]) <= max(
            0.03 * exact[2], 1
        )


def test_high_cardinality_voter_estimate_is_within_tolerance(spark):
    ((_, vote_count, voter_estimate),) = to_sorted_rows(
        estimated_voters(
            spark.range(600_000).selectExpr("1L AS movie_id", "id div 2 AS user_id")
        )
    )
    assert vote_count == 600_000 and abs(voter_estimate - 300_000) < 9_000


def test_finds_most_voted_films(spark, data_dir):
    exact_counts = Counter(
        movie_id
        for (movie_id,) in run_sql(
            data_dir, "SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL"
        )[1]
    )
    assert_heavy_hitters(
        to_sorted_rows(approx_most_voted_films(spark, data_dir)), exact_counts
    )


def test_finds_most_voted_films_when_cardinality_exceeds_sketch_capacity(spark):
    votes_df = spark.range(400_000).selectExpr(
        "if(id % 4 = 0, -bigint(sqrt(id div 4 % 20000)), id) AS movie_id"
    )
    exact_counts = Counter(votes_df.toArrow()["movie_id"].to_pylist())
    assert_heavy_hitters(to_sorted_rows(most_voted(votes_df, fan_in=1)), exact_counts)
    assert_heavy_hitters(to_sorted_rows(most_voted(votes_df)), exact_counts)


def test_most_voted_is_empty_when_all_movie_ids_are_null(spark):
    assert (
        to_sorted_rows(
            most_voted(spark.range(9).selectExpr("if(id < 0, id, NULL) AS movie_id"))
        )
        == []
    )


def test_percentiles_are_within_tolerance_when_group_exceeds_sketch_capacity(spark):
    films_df = spark.range(1, 200_001).selectExpr(
        "DATE'2001-01-01' AS release_date", "double(id) AS budget"
    )
    estimates = to_sorted_rows(
        compute_money_percentiles(
            films_df.selectExpr("*", "if(budget <= 700, budget, 0) AS revenue")
        )
    )
    assert len(estimates) == 2 * len(PERCENTILES)
    assert all(
        abs(100 * estimate / group_size - percentile) < 0.5
        for _, _, percentile, group_size, estimate in estimates
    )
