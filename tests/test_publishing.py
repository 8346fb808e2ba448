"""Tests for the refresh, daily append and export. The invalid inputs are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from reelmill import files
from reelmill.errors import InvalidValueError, MissingColumnError, SparseFieldError
from reelmill.plans.catalog.entries import clean_catalog
from reelmill.plans.deliveries.scans import RATINGS_QUARANTINE
from reelmill.plans.publishing.export import export_by_year, build_export_manifest
from reelmill.plans.publishing.rating_loads import append_daily_files
from reelmill.plans.wiki.fields import FILM_FIELDS
from reelmill.plans.wiki.films import clean_wiki
from reelmill.schemas import TABLE_SCHEMAS, VOTES_SCHEMA
from reelmill.sources.tables import read_table
from tests.support import to_sorted_rows


def test_strict_mode_reports_invalid_column_and_ignores_adult_rows(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "film_catalog")
    valid_df = raw_df.join(
        clean_catalog(raw_df).select("row_no"), "row_no", "left_semi"
    )
    invalid_df = valid_df.withColumn("budget", lit("unknown"))
    assert (
        clean_catalog(invalid_df.withColumn("adult", lit("True")), strict=True).count()
        == 0
    )
    with pytest.raises(InvalidValueError, match="budget holds 'unknown'"):
        clean_catalog(invalid_df, strict=True)
    with pytest.raises(MissingColumnError, match="tagline"):
        clean_catalog(raw_df.drop("tagline"))


def test_required_field_must_be_populated_in_over_ten_percent_of_films(spark):
    def records(with_budget: int):
        field_exprs = {field: "'x'" for field in FILM_FIELDS.values()} | {
            "imdb_link": "'tt000000' || id",
            "Budget": f"if(id < {with_budget}, '', NULL)",
        }
        map_entries = ", ".join(
            f"'{field}', {expr}" for field, expr in field_exprs.items()
        )
        return spark.range(10).selectExpr(
            "id AS record_no", f"to_json(map({map_entries})) AS record_json"
        )

    assert clean_wiki(records(with_budget=2)).count() == 10
    with pytest.raises(SparseFieldError, match="lack: Budget$"):
        clean_wiki(records(with_budget=1))


def test_daily_append_is_idempotent_and_rejected_files_can_be_retried(spark, store):
    def lines(**files):
        rows = [
            (file_name, line_no, line)
            for file_name, content in files.items()
            for line_no, line in enumerate(content, 1)
        ]
        return spark.createDataFrame(rows, TABLE_SCHEMAS["rating_lines"]).coalesce(1)

    valid_lines = ["userId,movieId,rating,timestamp", "1,2,3,4", "1,2,3,4"]
    invalid_lines = ["user,film", "5,6"]
    assert (
        append_daily_files(store, lines(monday=valid_lines, tuesday=invalid_lines)) == 2
    )
    assert (
        append_daily_files(store, lines(monday=valid_lines, tuesday=invalid_lines)) == 0
    )
    assert (
        append_daily_files(store, lines(monday=valid_lines, tuesday=valid_lines)) == 2
    )
    assert (store.count("ratings"), store.count(RATINGS_QUARANTINE)) == (4, 2)


def test_second_export_overwrites_all_partitions(spark, store):
    def run_export(year: int, epoch: int):
        movies_df = spark.range(2).selectExpr(
            "id", f"if(id = 0, NULL, DATE'{year}-05-05') AS release_date"
        )
        export_by_year(
            store.root,
            movies_df,
            spark.createDataFrame([(1, 2, 3.0, epoch)], VOTES_SCHEMA),
        )

    run_export(1999, 0)
    run_export(2001, -1)
    assert to_sorted_rows(build_export_manifest(spark, store.root)) == [
        ("movies", 0, 1),
        ("movies", 2001, 1),
        ("ratings", 0, 1),
    ]
    for reader in (spark.read, spark.read.option("recursiveFileLookup", True)):
        assert to_sorted_rows(
            reader.parquet(f"{store.root}/ratings").select("rated_epoch")
        ) == [(-1,)]
    assert sorted(path.name for path in Path(store.root, "movies").glob("*=*")) == [
        "folder_year=0",
        "folder_year=2001",
    ]
