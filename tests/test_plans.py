"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from reelmill.plans.analytics.genres import film_attributes
from reelmill.plans.analytics.people import film_credits
from reelmill.plans.catalog.entries import catalog_clean
from reelmill.plans.movies.table import movies_with_ratings, load_unique_films
from reelmill.plans.wiki.films import wiki_first_per_film
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def unabridged(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield


def test_film_table_plan_avoids_expensive_operators_and_prunes_columns(
    spark, sample_dir
):
    plan = get_executed_plan(movies_with_ratings(spark, sample_dir))
    assert not any(
        node in plan
        for node in (
            "Python",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
            "rated_epoch",
        )
    )


def test_adult_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(adult,False)" in get_executed_plan(catalog_clean(spark, sample_dir))


def test_unused_overview_column_is_pruned(spark, sample_dir):
    assert "overview" not in get_executed_plan(
        load_unique_films(spark, sample_dir, "budget")
    )


def test_each_record_is_parsed_once(spark, sample_dir):
    plan = get_executed_plan(wiki_first_per_film(spark, sample_dir))
    assert plan.count("from_json(ArrayType(MapType(StringType,VariantType") == 1
    assert sum("from_json(" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("query", [film_credits, film_attributes])
def test_grouping_exploded_arrays_reuses_film_partitioning(spark, sample_dir, query):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)",
        get_executed_plan(query(spark, sample_dir)),
    )
    assert shuffle_keys and not any(
        "person" in keys or "label" in keys for keys in shuffle_keys
    )
