"""CLI tests using a minimal set of synthetic input files."""

import json
from datetime import datetime

import pytest

from reelmill.cli import main
from reelmill.plans.incremental.movies import read_current_films
from reelmill.plans.wiki.fields import FILM_FIELDS
from reelmill.schemas import CATALOG_COLUMNS
from reelmill.sinks.folder import FolderStore
from tests.odd_tables import to_csv_text, write_tables
from tests.support import to_sorted_rows

WIKI_RECORD = dict.fromkeys(FILM_FIELDS.values(), "x") | {
    "imdb_link": "tt0000001",
    "Budget": "$2 million",
}
CATALOG_ENTRY = dict.fromkeys(CATALOG_COLUMNS) | {
    "adult": "False",
    "id": "7",
    "imdb_id": "tt0000001",
    "budget": "0",
}


def run(*args: str, **options) -> int:
    return main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def inputs(tmp_path) -> dict:
    contents = {
        "scrape": json.dumps([WIKI_RECORD]),
        "catalog": to_csv_text([CATALOG_ENTRY.keys(), CATALOG_ENTRY.values()]),
        "ratings": "userId,movieId,rating,timestamp\n1,7,4.0,0\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return {name: tmp_path / name for name in contents}


def test_refresh_append_and_export(spark, inputs, store, tmp_path):
    assert run("check", **inputs) == 0
    assert run("refresh", **inputs, scrape_layout="array", target=store.root) == 0
    assert to_sorted_rows(
        store.read("movies").select("kaggle_id", "budget", "rating_4_0")
    ) == [(7, 2e6, 1)]
    assert run("append-ratings", ratings=inputs["ratings"], target=store.root) == 0
    assert run("load-ratings", ratings=inputs["ratings"], target=store.root) == 0
    assert run("export", source=store.root, target=tmp_path / "export") == 0
    assert spark.read.parquet(str(tmp_path / "export" / "ratings")).count() == 3
    assert run("unused", source=store.root) == 0


def test_invalid_input_returns_nonzero_exit_code_and_logs_reason(inputs, store, caplog):
    inputs["catalog"].write_text("id\n7\n")
    assert run("check", **inputs) == 1
    assert run("refresh", **inputs, target=store.root) == 1
    assert "imdb_id" in caplog.text and not store.has_table("movies")


def test_start_update_and_watch(spark, inputs, store, tmp_path):
    assert run("start", **inputs, scrape_layout="array", target=store.root) == 0
    inputs["scrape"].write_text(json.dumps([WIKI_RECORD | {"Budget": "$3 million"}]))
    batch_time = datetime(2025, 1, 1)
    write_tables(
        tmp_path,
        catalog_updates=[
            (1, batch_time, *(CATALOG_ENTRY | {"title": "Kiln"}).values())
        ],
        rating_feed=[(2, 7, 4.0, 0, batch_time)],
    )
    update_paths = {
        "updates": tmp_path / "catalog_updates.parquet",
        "votes": tmp_path / "rating_feed.parquet",
    }
    assert (
        run(
            "update",
            batch_id="2025-01-01",
            scrape=inputs["scrape"],
            **update_paths,
            target=store.root,
        )
        == 0
    )
    assert to_sorted_rows(
        read_current_films(store.snapshot()).select("title", "budget", "rating_4_0")
    ) == [("Kiln", 3e6, 2)]

    watch_store = FolderStore(spark, str(tmp_path / "watched"))
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "new.json").write_text(
        json.dumps([WIKI_RECORD, WIKI_RECORD | {"imdb_link": "tt0000002"}])
    )
    spark.read.parquet(str(update_paths["votes"])).write.parquet(str(tmp_path / "feed"))
    assert (
        run(
            "watch-new-films",
            inbox=tmp_path / "pages",
            source=store.root,
            target=watch_store.root,
        )
        == 0
    )
    assert (
        run(
            "watch-low-budgets",
            inbox=tmp_path / "feed",
            source=store.root,
            target=watch_store.root,
        )
        == 0
    )
    assert to_sorted_rows(watch_store.read("new_films").select("imdb_id")) == [
        ("tt0000002",)
    ]
    assert to_sorted_rows(
        watch_store.read("low_budget_tally").select("title", "votes")
    ) == [("Kiln", 1)]


def test_stream_and_query(spark, odd_dir, store, tmp_path):
    spark.read.parquet(f"{odd_dir}/rating_feed.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    assert run("stream", "sessions", inbox=tmp_path / "inbox", target=store.root) == 0
    assert (
        run("query", "ratings_quality_report", data=odd_dir, output=tmp_path / "report")
        == 0
    )
    assert (
        store.count("sessions") > 0
        and spark.read.parquet(str(tmp_path / "report")).count() == 9
    )
