"""Tests that merge results are independent of batching, ordering, replays and interruptions."""

import pytest
from pyspark.sql.functions import pmod, xxhash64

from reelmill.plans.deliveries.scans import SCRAPE_QUARANTINE
from reelmill.plans.incremental import catalog, scrape, votes
from reelmill.plans.wiki.films import wiki_films_clean
from reelmill.sources.tables import read_table
from tests.support import assert_matches_sql, get_expected_rows


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def split_into_unordered_batches(df, num_batches: int = 2):
    """Split rows into batches by hash, ignoring arrival order."""
    return [
        df.filter(pmod(xxhash64(*df.columns), num_batches) == index)
        for index in range(num_batches)
    ]


def merge_with_replay(store, merge_fn, changes_df) -> None:
    """Merge the changes in two batches, then replay the first.

    The replay uses a new batch ID, so the merge itself must be idempotent.
    """
    first_df, second_df = split_into_unordered_batches(changes_df)
    for batch_id, batch_df in (
        ("a", first_df),
        ("b", second_df),
        ("a again", first_df),
    ):
        store.apply_once(batch_id, merge_fn, batch_df)


def test_catalog_upsert_is_order_independent(odd_dir, store, table):
    store.apply_once(
        "start",
        catalog.CATALOG.start,
        catalog.build_initial_entries(table("film_catalog")),
    )
    merge_with_replay(store, catalog.merge_updates, table("catalog_updates"))
    assert_matches_sql(
        catalog.filter_listed_entries(catalog.CATALOG.read(store.snapshot())),
        odd_dir,
        "catalog_upsert",
    )
    quarantined_count = store.read(catalog.UPDATE_QUARANTINE).distinct().count()
    assert (
        quarantined_count + len(get_expected_rows(odd_dir, "usable_updates"))
        == table("catalog_updates").distinct().count()
    )


def test_scrape_merge_is_order_independent(spark, odd_dir, store, table):
    store.apply_once(
        "start",
        scrape.PAGES.start,
        scrape.build_initial_pages(wiki_films_clean(spark, odd_dir)),
    )
    merge_with_replay(store, scrape.merge_scrape_files, table("wiki_files"))
    assert_matches_sql(
        scrape.PAGES.read(store.snapshot()).drop("file_name", "element_no"),
        odd_dir,
        "wiki_rescrape_merge",
    )
    assert store.count(SCRAPE_QUARANTINE) > 0


def test_votes_upsert_is_order_independent(odd_dir, store, table):
    store.apply_once("start", votes.start_current_votes, table("ratings"))
    merge_with_replay(store, votes.merge_current_votes, table("rating_feed"))
    assert_matches_sql(
        votes.CURRENT_VOTES.read(store.snapshot()), odd_dir, "votes_upsert"
    )
    assert store.count(votes.INVALID_VOTES) > 0
