"""Tests for the partitioning of per-person vote timelines."""

import re
from datetime import date

from reelmill.operators import partitioning
from reelmill.plans.models.release_day import _compute_prior_vote_totals
from tests.support import get_executed_plan, to_sorted_rows


def test_prior_vote_totals_partition_by_person_and_year_to_bound_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    release_dates = [
        date(1970, 1, 1),
        date(1970, 12, 31),
        date(1971, 1, 1),
        date(1973, 6, 1),
        date(1990, 1, 1),
    ]
    roles_df = spark.createDataFrame(
        [
            ("Made-up name", film_id, day, release_dates[0], release_dates[-1])
            for film_id, day in enumerate(release_dates)
        ],
        "person string, kaggle_id bigint, release_date date, first_release date, last_release date",
    )
    daily_votes_df = spark.range(2000).selectExpr(
        "id AS user_id", "0L AS movie_id", "2.5D AS rating", "id * 86400 AS rated_epoch"
    )
    totals_df = _compute_prior_vote_totals(roles_df, daily_votes_df)
    assert re.search(
        r"Exchange hashpartitioning\(person#\d+, year#\d+, 21\)",
        get_executed_plan(totals_df),
    )
    counts = [min((day - release_dates[0]).days, 2000) for day in release_dates]
    assert to_sorted_rows(totals_df) == [
        ("Made-up name", day, count, 2.5 * count)
        for day, count in zip(release_dates, counts)
    ]
