"""Tests that queries match their reference SQL, where it exists, on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from reelmill.queries import find_queries
from reelmill.sql import has_statement
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql

QUERIES = find_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            name: (
                stream_pool if "streaming" in QUERIES[name].__module__ else batch_pool
            ).submit(compare_with_sql, name)
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize(
    "name",
    [
        "catalog_null_profile",
        "catalog_history",
        "film_identity_clusters",
        "ratings_load_audit",
        "ratings_load_restart",
        "ratings_quality_report",
        "similar_films",
        "stream_trending_films",
        "votes_upsert",
        "wiki_field_profile",
        "wiki_wide_table",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    input_dir = write_tables(tmp_path)
    assert_matches_sql(QUERIES[name](spark, input_dir), input_dir, name)


@pytest.mark.parametrize("name", ["late_votes_report", "stream_trending_films"])
def test_query_handles_extreme_arrival_timestamps(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path,
        rating_feed=[(1, 2, 3.0, 4, datetime(year, 2, 1)) for year in (1, 1960, 9999)],
    )
    assert_matches_sql(QUERIES[name](spark, input_dir), input_dir, name)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
