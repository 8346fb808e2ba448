"""Parse the monetary amounts, dates and running times of every film record, and report parse failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelmill.functions.dates import extract_date_text, parse_mixed_dates
from reelmill.functions.durations import parse_duration
from reelmill.functions.money import parse_money
from reelmill.functions.text import flatten_text
from reelmill.operators.columns import clean_money_column, derive_where_present
from reelmill.operators.quality import split_rejects
from reelmill.plans.wiki.fields import PARSED_FIELDS
from reelmill.plans.wiki.films import field_cell, film_records, type_films
from reelmill.sinks.folder import FolderStore
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently


def _select_field_cells(records: DataFrame, *columns: str) -> DataFrame:
    return film_records(records).select(
        "record_no", *(field_cell(PARSED_FIELDS[name]).alias(name) for name in columns)
    )


def extract_money_amounts(records: DataFrame) -> DataFrame:
    """Parse `box_office` and `budget` for each film record; null where no amount can be parsed."""
    cells = _select_field_cells(records, "box_office", "budget")
    return clean_money_column(
        clean_money_column(cells, "box_office", "box_office"), "budget", "budget"
    )


def extract_release_dates(records: DataFrame) -> DataFrame:
    """Extract `date_text` from each film record and parse it into `release_date`."""
    cells = _select_field_cells(records, "release_date")
    extracted = derive_where_present(
        cells,
        "release_date",
        "date_text",
        lambda cell: extract_date_text(flatten_text(cell)),
    )
    return extracted.withColumn("release_date", parse_mixed_dates(col("date_text")))


def extract_running_times(records: DataFrame) -> DataFrame:
    """Parse `running_time` for each film record: 0 if unparseable, null if missing."""
    cells = _select_field_cells(records, "running_time")
    return derive_where_present(
        cells,
        "running_time",
        "running_time",
        lambda cell: parse_duration(flatten_text(cell)),
    )


def find_unparseable_values(records: DataFrame) -> DataFrame:
    """Return one row per non-null value that fails to parse, with the rejection reason."""
    texts = _select_field_cells(records, *PARSED_FIELDS).withColumns(
        {name: flatten_text(col(name)) for name in PARSED_FIELDS}
    )
    date_text = extract_date_text(col("release_date"))
    reasons = {
        "box_office": when(parse_money(col("box_office")).isNull(), "no_amount"),
        "budget": when(parse_money(col("budget")).isNull(), "no_amount"),
        "release_date": when(date_text.isNull(), "no_date").when(
            parse_mixed_dates(date_text).isNull(), "impossible_date"
        ),
        "running_time": when(parse_duration(col("running_time")) == 0, "no_duration"),
    }
    checks = {
        PARSED_FIELDS[name]: (col(name), when(col(name).isNotNull(), reason))
        for name, reason in reasons.items()
    }
    _, rejects = split_rejects(texts, checks, ["record_no"])
    return rejects.toDF("record_no", "field_name", "raw_text", "reason")


def store_parsed_values(store: FolderStore, records: DataFrame) -> None:
    """Write all typed film records to `film_records` and the unparseable values to `value_rejects`."""
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace("film_records", type_films(film_records(records))),
            lambda: commit.replace("value_rejects", find_unparseable_values(records)),
        )


def wiki_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box office and budget of every film record, in dollars."""
    return extract_money_amounts(read_table(spark, data_dir, "wiki_records"))


def wiki_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release date of every film record, along with the text it was parsed from."""
    return extract_release_dates(read_table(spark, data_dir, "wiki_records"))


def wiki_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running time of every film record, in minutes."""
    return extract_running_times(read_table(spark, data_dir, "wiki_records"))


def wiki_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped amounts, dates and running times that are present but fail to parse."""
    store = FolderStore.scratch(spark, "parsed-values")
    store_parsed_values(store, read_table(spark, data_dir, "wiki_records"))
    return store.read("value_rejects")
