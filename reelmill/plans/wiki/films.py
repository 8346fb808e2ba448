"""Transform semi-structured scraped records into one typed row per film."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, transform, when

from reelmill.errors import SparseFieldError
from reelmill.functions.dates import extract_date_text, parse_mixed_dates
from reelmill.functions.durations import parse_duration
from reelmill.functions.expressions import constant_array, let
from reelmill.functions.json_text import first_present, is_filled, string_value, to_cell
from reelmill.functions.money import parse_money
from reelmill.functions.text import extract_id, flatten_text
from reelmill.operators.aggregates import MAX_NULL_FRACTION, dedupe_keep_first, is_dense
from reelmill.operators.records import (
    filter_key_presence,
    fold_keys_to_map,
    has_any_key,
    merge_synonym_keys,
)
from reelmill.plans.wiki import fields
from reelmill.sources.scrape import parse_records
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint_with_totals


class CleanedScrape(NamedTuple):
    """The typed films, the malformed records (those that are not JSON objects), and the film count."""

    films: DataFrame
    malformed: DataFrame
    film_count: int


@cache
def verdict() -> Column:
    """Label a parsed record as `film` or with the first rejection reason that applies."""
    return (
        when(col("rec").isNull(), "malformed")
        .when(~has_any_key(fields.DIRECTOR_KEYS), "no_director")
        .when(~has_any_key([fields.LINK_KEY]), "no_link")
        .when(has_any_key([fields.SERIES_KEY]), "series")
        .otherwise("film")
    )


def _get_source_keys(field: str) -> list[str]:
    return [*fields.SYNONYMS.get(field, ()), field]


@cache
def field_value(field: str) -> Column:
    """Return a field's value as `normalize_records` would resolve it, without rebuilding the record."""
    return first_present(col("rec"), constant_array(_get_source_keys(field)))


@cache
def field_cell(field: str) -> Column:
    return to_cell(field_value(field))


@cache
def title_id() -> Column:
    """Extract the IMDb ID from the record's link. This is the join key between the scrape and the catalog."""
    return extract_id(string_value(field_value(fields.LINK_KEY)))


def film_records(records: DataFrame) -> DataFrame:
    """Parse records and keep those with a director and an IMDb link, excluding series."""
    return filter_key_presence(
        parse_records(records),
        fields.DIRECTOR_KEYS,
        [fields.LINK_KEY],
        [fields.SERIES_KEY],
    )


def normalize_records(films: DataFrame) -> DataFrame:
    """Move alternate titles into `alt_titles` and merge synonym keys under their canonical names."""
    return merge_synonym_keys(
        fold_keys_to_map(films, fields.ALT_TITLE_KEYS, "alt_titles"), fields.SYNONYMS
    )


def _field_values(columns: Iterable[str]) -> Column:
    """Return the raw values for the given film columns as a single array."""
    keys = constant_array(
        [_get_source_keys(fields.FILM_FIELDS[column]) for column in columns],
        "array<string>",
    )
    return transform(keys, lambda synonyms: first_present(col("rec"), synonyms))


def _parse_amount_value(value: Column) -> Column:
    return parse_money(flatten_text(to_cell(value)))


def _parse_date_value(value: Column) -> Column:
    return let(extract_date_text(flatten_text(to_cell(value))), parse_mixed_dates)


def _parse_duration_value(value: Column) -> Column:
    return let(flatten_text(to_cell(value)), parse_duration)


# Maps each kind of value to its parser and the columns it applies to.
_PARSERS_BY_KIND = {
    "texts": (string_value, list(fields.TEXT_FIELDS)),
    "amounts": (_parse_amount_value, ["box_office", "budget"]),
    "dates": (_parse_date_value, ["release_date"]),
    "durations": (_parse_duration_value, ["running_time"]),
    "lists": (to_cell, list(fields.LIST_FIELDS)),
}


def _group_columns_by_kind(columns: Collection[str]) -> dict[str, tuple[str, ...]]:
    grouped = {
        kind: tuple(name for name in names if name in columns)
        for kind, (_, names) in _PARSERS_BY_KIND.items()
    }
    return {kind: names for kind, names in grouped.items() if names}


@cache
def _parse_field_values(kind: str, columns: tuple[str, ...]) -> Column:
    parser, _ = _PARSERS_BY_KIND[kind]
    return transform(_field_values(columns), parser)


def _pack(films: DataFrame, columns: Collection[str], **extra: Column) -> DataFrame:
    """Replace the record with its IMDb ID and one array of typed values per kind.

    Using a separate expression per column makes codegen produce a method that exceeds the JVM's size limit.
    """
    arrays = {
        kind: _parse_field_values(kind, names)
        for kind, names in _group_columns_by_kind(columns).items()
    }
    return films.withColumns({"imdb_id": title_id(), **arrays, **extra}).drop(
        "rec", "record_json"
    )


def _unpack(packed: DataFrame, columns: Collection[str]) -> DataFrame:
    grouped = _group_columns_by_kind(columns)
    exprs = [
        f"{kind}[{index}] AS {name}"
        for kind, names in grouped.items()
        for index, name in enumerate(names)
    ]
    return packed.selectExpr(
        *(name for name in packed.columns if name not in grouped), *exprs
    )


def type_films(films: DataFrame) -> DataFrame:
    """Replace each row's record with the typed `FILM_COLUMNS`."""
    return _unpack(_pack(films, fields.FILM_FIELDS), fields.FILM_FIELDS)


@cache
def _audit_columns() -> dict[str, Column]:
    return {
        "filled": transform(_field_values(fields.FILM_FIELDS), is_filled),
        "malformed": expr("if(rec IS NULL, struct(record_no, record_json), NULL)"),
    }


@cache
def _filled_count_metrics() -> dict[str, Column]:
    counts = {
        field: expr(f"count_if(filled[{index}])")
        for index, field in enumerate(fields.FILM_FIELDS.values())
    }
    return {"imdb_id": count("imdb_id"), **counts}


def split_scrape(
    records: DataFrame, columns: Collection[str] = fields.FILM_FIELDS, **extra: Column
) -> CleanedScrape:
    """Split a full scrape into typed films (the first record per IMDb ID) and malformed records.

    Raises `SparseFieldError` if any film field is too sparse, which indicates schema drift in the scrape.
    The JSON is parsed once: both outputs and the null counts come from one checkpointed pass. Spark
    cannot prune columns across a checkpoint, so `columns` selects which ones to parse. `extra` adds
    columns derived from `rec`.
    """
    parsed = parse_records(records).filter(verdict().isin("film", "malformed"))
    deduped = dedupe_keep_first(
        _pack(parsed, columns, **_audit_columns(), **extra),
        ["imdb_id", "malformed"],
        ["record_no"],
    )
    checkpointed, totals = checkpoint_with_totals(
        deduped, films=expr("count_if(malformed IS NULL)"), **_filled_count_metrics()
    )
    film_count = totals["films"]
    sparse_fields = [
        field
        for field in _filled_count_metrics()
        if not is_dense(film_count - totals[field], film_count)
    ]
    if sparse_fields:
        raise SparseFieldError(
            f"at least {MAX_NULL_FRACTION:.0%} of the {film_count} scraped films lack: {', '.join(sparse_fields)}"
        )
    return CleanedScrape(
        _unpack(
            checkpointed.filter("malformed IS NULL").drop(*_audit_columns()), columns
        ),
        checkpointed.filter("malformed IS NOT NULL").select("malformed.*"),
        film_count,
    )


def clean_wiki(
    records: DataFrame, columns: Collection[str] = fields.FILM_FIELDS, **extra: Column
) -> DataFrame:
    """Return only the cleaned films from `split_scrape`."""
    return split_scrape(records, columns, **extra).films


def dedupe_film_records(records: DataFrame) -> DataFrame:
    """Return the first `record_no` and the film record count (`copies`) per IMDb ID. Null IDs form one group."""
    grouped = film_records(records).groupBy(title_id().alias("imdb_id"))
    deduped = grouped.agg(
        F.min("record_no").alias("record_no"), count("*").alias("copies")
    )
    return deduped.select("record_no", "imdb_id", "copies")


def wiki_film_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scraped record as a film or with its rejection reason."""
    return parse_records(read_table(spark, data_dir, "wiki_records")).select(
        "record_no", verdict().alias("verdict")
    )


def wiki_first_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which record deduplication keeps for each IMDb ID, and how many times the film was scraped."""
    return dedupe_film_records(read_table(spark, data_dir, "wiki_records"))


def wiki_films_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per scraped film, with normalized credits and parsed amounts, date and running time."""
    return clean_wiki(read_table(spark, data_dir, "wiki_records"))
